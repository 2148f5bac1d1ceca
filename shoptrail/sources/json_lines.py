"""Session exports and prediction files in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    transform,
)

from shoptrail.execution import repartition_small_scan
from shoptrail.functions.lists import or_empty
from shoptrail.functions.strict_json import is_absent, is_string, with_parsed_json

_SESSION_FIELDS = (
    "session: BIGINT, events: ARRAY<STRUCT<aid: BIGINT, ts: BIGINT, type: VARIANT>>"
)
_PREDICTION_FIELDS = "session: BIGINT, predictions: ARRAY<BIGINT>"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no, line``. A missing path raises an error.

    ``line_no`` is a struct sort key that orders lines by file path, then by position in the file.
    """
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return repartition_small_scan(
        spark.read.text(path).select(
            sort_key.alias("line_no"), col("value").alias("line")
        )
    )


def write_lines(lines: DataFrame, path: str, keep_order: bool = False) -> None:
    """Write a ``line_no, line`` table as text files in a new directory."""
    (lines.orderBy("line_no") if keep_order else lines).select("line").write.text(path)


def _cast_event_type(event: Column) -> Column:
    return event.withField("type", event["type"].cast("string"))


def _has_wrong_type(event: Column) -> Column:
    return ~is_absent(event["type"]) & ~is_string(event["type"])


def validate_session_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_good``, ``session`` and ``events`` to every line.

    A valid line is a JSON object with an integer session and no type mismatch at any nesting level.
    Missing fields become null and unknown fields are ignored.
    """
    events = col("doc.events")
    has_type_mismatch = coalesce(exists(events, _has_wrong_type), lit(False))
    return with_parsed_json(lines, "line", _SESSION_FIELDS).select(
        *lines.columns,
        (col("doc.session").isNotNull() & ~has_type_mismatch).alias("is_good"),
        col("doc.session").alias("session"),
        transform(events, _cast_event_type).alias("events"),
    )


def parse_sessions(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of a session export into ``line_no, session, events``."""
    return (
        validate_session_lines(lines)
        .filter("is_good")
        .select("line_no", "session", "events")
    )


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Parse valid prediction lines into ``line_no, session, predictions`` (never null)."""
    return (
        with_parsed_json(lines, "line", _PREDICTION_FIELDS)
        .filter(col("doc.session").isNotNull())
        .select(
            "line_no", "doc.session", or_empty("doc.predictions").alias("predictions")
        )
    )


def last_line_per_session(parsed_df: DataFrame, column: str) -> DataFrame:
    """Deduplicate by ``session``, keeping the last ``column`` value, as later lines are updates."""
    return parsed_df.groupBy("session").agg(max_by(column, "line_no").alias(column))


def read_session_export(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as nested sessions, one row per valid line."""
    return parse_sessions(read_lines(spark, path)).drop("line_no")
