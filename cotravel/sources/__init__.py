"""Readers and writers for text logs, reports, Parquet tables and daily partitions."""
