"""Reusable DataFrame operators: divisor apportionment and per-group ranking."""
