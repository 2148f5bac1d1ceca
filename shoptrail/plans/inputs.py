"""Helpers for loading tables from a data directory in the formats the queries need."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.execution import new_scratch_path, repartition_small_scan
from shoptrail.sources.json_lines import write_lines
from shoptrail.sources.parquet import read_table, table_path
from shoptrail.sources.replay import StoredLog, split_into_loads


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning small scans so that expensive per-row work uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, table_name))


def materialize_jsonl_files(
    spark: SparkSession, data_dir: str, table_name: str, keep_order: bool = False
) -> str:
    """Write a table of numbered lines as JSON Lines files and return the output path."""
    path = new_scratch_path(spark, table_name)
    write_lines(read_table(spark, data_dir, table_name), path, keep_order)
    return path


def load_replay_log(data_dir: str, table_name: str) -> StoredLog:
    """Return a message or request table as a replayable log.

    Events wait for the prediction topic, so that log is marked closed: no more records will arrive.
    """
    time_col = (
        "received_at"
        if schemas.TABLE_SCHEMAS[table_name] == schemas.REQUESTS_SCHEMA
        else "arrived_at"
    )
    is_closed = table_name == "prediction_messages"
    return StoredLog(
        table_path(data_dir, table_name),
        schemas.TABLE_SCHEMAS[table_name],
        time_col,
        is_closed,
    )


def split_log_into_loads(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> dict[str, DataFrame]:
    """Split the full event log into named incremental loads, oldest first."""
    load_dfs = split_into_loads(
        read_table(spark, data_dir, "collected_events"), "created_at", loads
    )
    return {f"load-{load_no}": df for load_no, df in enumerate(load_dfs, start=1)}
