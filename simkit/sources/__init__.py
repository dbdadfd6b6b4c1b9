"""Readers and writers: Parquet tables, rating lines, the exported pair table, versioned tables and text folders."""
