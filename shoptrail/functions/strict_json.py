"""Strict JSON parsing that rejects input Spark's reader would silently accept.

By default Spark allows single quotes, ignores text after the first value and coerces any value
into a string field. Here the input must be exactly one standard JSON object, and string fields are
declared as VARIANT so their actual type can be validated.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# The key is random so that input cannot spoof the sentinel.
_END_SENTINEL = f"mark_{secrets.token_hex(8)}"


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a regular column's expression into every filter that references it. It does not
    inline through generators, so the columns are added with a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def with_parsed_json(df: DataFrame, json_col: str, fields: str) -> DataFrame:
    """Parse ``json_col`` into a ``doc`` struct, null unless it is an object matching ``fields``.

    The input is wrapped in an array and followed by a sentinel. The sentinel is parsed as the
    second element only if the input is exactly one JSON value.
    """
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['),
        col(json_col),
        lit(f',{{"{_END_SENTINEL}":true}}]}}'),
    )
    schema = f"{_END_SENTINEL} ARRAY<STRUCT<{fields}, {_END_SENTINEL}: BOOLEAN>>, malformed STRING"
    parsed_df = with_columns_once(df, {"doc": from_json(wrapped, schema, _OPTIONS)})
    elements = col("doc")[_END_SENTINEL]
    is_valid = get(elements, 1)[_END_SENTINEL] & col("doc.malformed").isNull()
    return parsed_df.withColumn("doc", when(is_valid, get(elements, 0)))


def is_absent(value: Column) -> Column:
    """Check whether a VARIANT field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a VARIANT field is a JSON string."""
    return schema_of_variant(value) == "STRING"


def as_integer(value: Column) -> Column:
    """Return a VARIANT field's value if it is an unquoted 64-bit integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_string(value: Column) -> Column:
    """Return a VARIANT field's value if it is a JSON string, otherwise null."""
    return when(is_string(value), value.try_cast("string"))
