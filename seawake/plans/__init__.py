"""End-to-end jobs over a folder of tables, and DuckDB statements used to check them."""
