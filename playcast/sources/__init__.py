"""Reading and writing tables, CSV files and reports."""
