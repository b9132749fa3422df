"""Readers and writers: raw log files, the Parquet store and JDBC."""
