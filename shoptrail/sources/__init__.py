"""Readers and writers: Parquet, JSON Lines, message topics and relational databases."""
