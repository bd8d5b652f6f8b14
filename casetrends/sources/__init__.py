"""Readers and writers: Parquet tables, case CSV files, the population list and JSON."""
