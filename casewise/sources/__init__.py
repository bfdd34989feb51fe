"""Readers: CSV and Parquet feeds with header checks, catalog tables, JDBC, upload files and topics."""
