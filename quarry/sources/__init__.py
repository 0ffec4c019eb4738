"""Readers and writers: Parquet tables, text lines, CSV, LIBSVM and report files."""
