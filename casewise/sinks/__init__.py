"""Writers: CSV and Parquet files, format-chosen targets and catalog inserts."""
