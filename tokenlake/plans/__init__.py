"""End-to-end queries. Every query takes (spark, tables_dir) and returns a DataFrame."""
