"""Readers and writers: Parquet tables, CSV, JSON, text, binary files and JDBC."""
