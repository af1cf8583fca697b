"""Readers and writers for Parquet and CSV sources and sinks."""
