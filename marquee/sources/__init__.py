"""Readers and writers: warehouse Parquet tables, `::` export lines, text sinks."""
