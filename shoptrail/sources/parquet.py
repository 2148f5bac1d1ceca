"""Read and write Parquet tables on any Spark-supported file system."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.execution import run_concurrently
from shoptrail.sources.folders import is_directory


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def _read_with_schema_check(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, raising ``ValueError`` if an expected column is missing.

    Spark reads missing columns as nulls, so a wrong path would otherwise silently produce empty
    results.
    """
    df = spark.read.schema(schema).parquet(path)
    missing_columns = set(df.columns) - set(spark.read.parquet(path).columns)
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    return df


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset of nested sessions."""
    return _read_with_schema_check(spark, path, schemas.SESSIONS_SCHEMA)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the server's log of accepted events, or one incremental load of it."""
    return _read_with_schema_check(spark, path, schemas.EVENT_LOG_SCHEMA)


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if is_directory(spark, path) else [])
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with zstd-compressed Parquet and read it back."""
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite tables concurrently, each at ``output_dir/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def append_missing(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str | None = None,
    target_filter: Column | None = None,
) -> DataFrame:
    """Append rows whose keys are not already in the table and return the full table.

    The append is idempotent: repeating a call or retrying an interrupted one adds no duplicates.
    ``target_filter`` limits which existing rows are compared, so old partitions can be pruned.
    """
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    if is_directory(spark, path):
        existing = (
            reader.parquet(path)
            if target_filter is None
            else reader.parquet(path).filter(target_filter)
        )
        rows = rows.join(existing, list(keys), "left_anti").select(rows.columns)
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(
        path, mode="append", partitionBy=partition_by, compression="zstd"
    )
    return reader.parquet(path)
