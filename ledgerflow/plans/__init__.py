"""The named jobs, each a function of (spark, table_dir) returning a DataFrame."""
