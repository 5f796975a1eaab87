"""Readers and writers: Parquet tables, landing-folder workbooks and JDBC."""
