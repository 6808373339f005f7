"""Readers and writers: Parquet datasets, raw archive lines, staged files and the stored table."""
