"""Column expressions shared by the plans: vote validity and exact percentages."""
