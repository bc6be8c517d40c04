"""Writers for CSV directories, Parquet tables and databases."""
