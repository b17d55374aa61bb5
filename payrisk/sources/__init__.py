"""Readers and writers: Parquet tables, CSV files, broker envelopes and run folders."""
