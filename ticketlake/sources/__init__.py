"""Readers and writers: ticket tables (Parquet) and the pipe-delimited landing text."""
