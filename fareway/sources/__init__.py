"""Readers and writers: Parquet tables, literal lookups, typed CSV, and the raw trip feed."""
