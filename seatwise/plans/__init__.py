"""Query plans: tallies, seat allocation, reports and ballot intake."""
