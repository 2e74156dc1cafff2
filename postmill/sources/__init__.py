"""Reading and writing: archive tables, JSON Lines, CSV and Parquet files, the lake, catalog tables."""
