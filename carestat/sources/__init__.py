"""Reading and writing tables: Parquet, CSV and versioned stored tables."""
