"""Readers for Parquet tables, folders of ZIP archives and folders of monthly CSV files."""
