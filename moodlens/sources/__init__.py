"""Readers and writers: Parquet tables and streams, CSV, topic records and sinks."""
