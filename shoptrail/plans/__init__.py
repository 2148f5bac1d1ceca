"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds each table in :data:`shoptrail.schemas.TABLE_SCHEMAS` as ``<name>.parquet``.
Queries that write tables use a new scratch directory and return the data read back from it. The
``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
