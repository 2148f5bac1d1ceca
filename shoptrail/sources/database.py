"""Read and write result tables in a relational database over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    from_utc_timestamp,
    lit,
    reflect,
    timestamp_micros,
    to_json,
    to_utc_timestamp,
    trim,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.execution import is_local

JDBC_URL_CONF_KEY = "spark.shoptrail.jdbc.url"

_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` holds credentials and any other Spark JDBC options.

    Timezone-naive timestamp columns hold wall-clock times in ``zone``, regardless of the session
    or system time zone. These are ambiguous during the repeated hour when daylight saving ends,
    so timestamps are written as epoch microseconds unless ``native_timestamps`` is set.
    Nested types are serialized as JSON strings because few databases support them. On read, each
    column is converted according to its type in the database.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    zone: str = "UTC"
    native_timestamps: bool = False

    @classmethod
    def resolve(
        cls, spark: SparkSession, url: str | None = None, **settings
    ) -> "Database":
        """Return the database at ``url``, falling back to ``spark.shoptrail.jdbc.url``.

        If neither is set, a local session gets a new in-memory Derby database that is visible
        only to its own process.
        """
        url = url or spark.conf.get(JDBC_URL_CONF_KEY, None)
        if url is None and not is_local(spark):
            raise ValueError(
                f"Set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
            )
        return cls(
            url or f"jdbc:derby:memory:shoptrail_{uuid.uuid4().hex};create=true",
            **settings,
        )

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Overwrite a table, preserving its indexes and grants, or ``append`` to it."""
        options = {
            "truncate": "true",
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        serialized_df = df.withColumns(
            {column.name: self._to_stored(column) for column in df.schema}
        )
        serialized_df.write.jdbc(self.url, table, mode=mode, properties=options)

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append a micro-batch with its ``batch_id``, skipping rows written by a failed attempt."""
        df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        self.write(df.limit(0), table, mode="ignore")
        existing_df = self.read(df.sparkSession, table, df.schema)
        self.write(
            df.exceptAll(existing_df.filter(col("batch_id") == batch_id)),
            table,
            "append",
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        split_on: str | None = None,
    ) -> DataFrame:
        """Read the columns in ``schema`` from a table, which may have been written externally.

        For a large table, set ``split_on`` to an integer partition column to read ranges
        in parallel over multiple connections.
        """
        reader = spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.options
        )
        source_fields = {
            column.name.lower(): column for column in reader.load(dbtable=table).schema
        }
        source_fields = [source_fields[name.lower()] for name in schema.names]

        quote_identifier = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        select_list = ", ".join(
            _select_expression(column).format(quote_identifier(column.name))
            for column in source_fields
        )
        source_df = reader.load(dbtable=f"(SELECT {select_list} FROM {table}) selected")
        if split_on is not None:
            lower_bound, upper_bound = source_df.agg(
                F.min(split_on), F.max(split_on)
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_on,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
                source_df = reader.load(
                    numPartitions=self.max_connections, **partition_options
                )
        return source_df.select(*map(self._from_stored, source_fields, schema)).toDF(
            *schema.names
        )

    def _to_stored(self, column: StructField) -> Column:
        if isinstance(column.dataType, _NESTED_TYPES):
            return to_json(column.name)
        if not isinstance(column.dataType, TimestampType):
            return col(column.name)
        if not self.native_timestamps:
            return unix_micros(column.name)
        system_zone = reflect(lit("java.time.ZoneId"), lit("systemDefault"))
        return to_utc_timestamp(from_utc_timestamp(column.name, self.zone), system_zone)

    def _from_stored(
        self, source_field: StructField, target_field: StructField
    ) -> Column:
        value = col(source_field.name)
        source_type = source_field.dataType
        target_type = target_field.dataType
        if isinstance(target_type, TimestampType) and isinstance(
            source_type, NumericType
        ):
            return timestamp_micros(value.cast("long"))
        if isinstance(target_type, TimestampType) and isinstance(
            source_type, TimestampNTZType
        ):
            return concat(trim(value), lit(f" {self.zone}")).cast(target_type)
        if isinstance(target_type, _NESTED_TYPES) and isinstance(
            source_type, StringType
        ):
            return from_json(value, target_type)
        return value.cast(target_type)


def _select_expression(column: StructField) -> str:
    """Return the SELECT expression template for a column.

    Timezone-naive timestamps are read as strings so that JDBC does not apply the system time zone.
    """
    return (
        "CAST({0} AS CHAR(40)) AS {0}"
        if isinstance(column.dataType, TimestampNTZType)
        else "{0}"
    )
