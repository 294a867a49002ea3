"""Reading the election tables and loading raw extracts into them."""
