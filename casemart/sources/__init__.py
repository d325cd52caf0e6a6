"""Readers and writers for landing directories, CSV uploads, Parquet tables and the catalog."""
