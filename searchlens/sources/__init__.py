"""Reading and writing: landed tables, landing CSV files, the raw zone, core tables, fetch results."""
