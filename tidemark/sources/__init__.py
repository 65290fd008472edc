"""Reading and writing: tables, CSV and Parquet, the history store, logs and models."""
