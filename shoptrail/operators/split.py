"""Deterministic time-based split into training sessions, validation inputs and labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    get,
    lit,
    md5,
    size,
    sort_array,
    struct,
)

from shoptrail import schemas
from shoptrail.execution import materialize
from shoptrail.functions.arithmetic import percent
from shoptrail.functions.clock import DAY_MS
from shoptrail.functions.lists import (
    complete_events,
    sort_by_time,
    items_of_types,
    length,
    filter_by_types,
)
from shoptrail.operators.events import flatten_events, nest_sessions, get_time_bounds
from shoptrail.operators.ordering import union_all
from shoptrail.operators.profiles import per_dataset
from shoptrail.schemas import CARTS, CLICKS, ORDERS
from shoptrail.sources.parquet import read_sessions, replace_tables

TEST_DAYS = 7
SEED = 42
MIN_EVENTS = 2


def compute_split_ts(sessions: DataFrame, test_days: int = TEST_DAYS) -> int:
    """Return the ``ts`` that is ``test_days`` days before the latest complete event."""
    return get_time_bounds(sessions)[1] - test_days * DAY_MS


def assign_split(sessions: DataFrame, split_ts: int) -> DataFrame:
    """Add ``is_validation``, true for sessions that start strictly after ``split_ts``."""
    first_ts = array_min(complete_events("events")["ts"])
    return sessions.withColumn(
        "is_validation", coalesce(first_ts > split_ts, lit(False))
    )


def train_sessions(sessions: DataFrame, split_ts: int) -> DataFrame:
    """Keep events strictly before ``split_ts``, dropping sessions left with fewer than two."""
    train_events = F.filter(
        complete_events("events"), lambda event: event["ts"] < split_ts
    )
    return sessions.filter(size(train_events) >= MIN_EVENTS).select(
        "session", sort_by_time(train_events).alias("events")
    )


def get_known_items(
    sessions: DataFrame, split_ts: int, strict: bool = False
) -> DataFrame:
    """Return the distinct items seen before ``split_ts``.

    If ``strict``, only sessions retained in the training set are considered.
    """
    events = flatten_events(train_sessions(sessions, split_ts) if strict else sessions)
    return events.dropna().filter(col("ts") < split_ts).select("aid").distinct()


def get_validation_sessions(
    sessions: DataFrame, split_ts: int, strict: bool = False
) -> DataFrame:
    """Return sessions that start after ``split_ts``, excluding events on unknown items."""
    known_items = materialize(
        get_known_items(sessions, split_ts, strict), "known-items"
    )
    events = flatten_events(
        assign_split(sessions, split_ts).filter("is_validation")
    ).dropna()
    return nest_sessions(events.join(known_items, "aid", "left_semi"), MIN_EVENTS)


def _build_labels(future_events: Column) -> Column:
    return struct(
        get(filter_by_types(future_events, [CLICKS])["aid"], 0).alias(CLICKS),
        items_of_types(future_events, [CARTS]).alias(CARTS),
        items_of_types(future_events, [ORDERS]).alias(ORDERS),
    )


def _label_flags() -> list[Column]:
    labels = col("labels")
    return [
        labels[CLICKS].isNotNull(),
        length(labels[CARTS]) > 0,
        length(labels[ORDERS]) > 0,
    ]


def cut_sessions(sessions: DataFrame, seed: int = SEED) -> DataFrame:
    """Split each time-ordered session into an ``events`` prefix and ``labels`` from the rest.

    The cutoff is derived from a hash of the seed and session ID, so it does not depend on row
    order, partitioning or other sessions. Sessions with no labels are dropped.
    """
    digest = md5(concat(lit(f"{seed}:"), col("session").cast("string")))
    num_events = size("events")
    cutoff = col("cut")
    has_click, has_carts, has_orders = _label_flags()
    return (
        sessions.withColumn(
            "cut", 1 + conv(digest.substr(1, 8), 16, 10).cast("long") % (num_events - 1)
        )
        .select(
            "session",
            F.slice("events", 1, cutoff).alias("events"),
            explode(
                array(_build_labels(F.slice("events", cutoff + 1, num_events)))
            ).alias("labels"),
        )
        .filter(has_click | has_carts | has_orders)
    )


@dataclass(frozen=True)
class Split:
    """The three tables of a train/validation split."""

    train_sessions: DataFrame
    valid_inputs: DataFrame
    valid_labels: DataFrame

    @classmethod
    def from_sessions(
        cls,
        sessions: DataFrame,
        test_days: int = TEST_DAYS,
        seed: int = SEED,
        strict: bool = False,
    ) -> "Split":
        """Split nested sessions. Events exactly at the split time are excluded from both sets."""
        split_ts = compute_split_ts(sessions, test_days)
        validation = cut_sessions(
            get_validation_sessions(sessions, split_ts, strict), seed
        )
        validation = materialize(validation, "validation")
        return cls(
            train_sessions(sessions, split_ts),
            validation.drop("labels"),
            validation.drop("events"),
        )

    @classmethod
    def load(cls, spark: SparkSession, split_dir: str) -> "Split":
        """Load a split written by :meth:`store`."""
        return cls(
            read_sessions(spark, f"{split_dir}/train_sessions"),
            read_sessions(spark, f"{split_dir}/valid_inputs"),
            spark.read.schema(schemas.LABELS_SCHEMA).parquet(
                f"{split_dir}/valid_labels"
            ),
        )

    def store(self, split_dir: str) -> "Split":
        """Write the tables as zstd Parquet, overwriting existing ones, and read them back."""
        return Split(**replace_tables(vars(self), split_dir))

    def labelled_inputs(self) -> DataFrame:
        """Join the validation inputs to their labels, with one column per label type."""
        return self.valid_inputs.join(self.valid_labels, "session").select(
            "session",
            "events",
            col("labels.clicks").alias("click_label"),
            col("labels.carts").alias("cart_labels"),
            col("labels.orders").alias("order_labels"),
        )


def _build_membership_flags(key_col: str, **tables: DataFrame) -> DataFrame:
    """Return one row per ``key_col`` value, with flags showing which tables contain it."""
    tagged = [
        df.select(key_col, lit(name).alias("source")) for name, df in tables.items()
    ]
    flags = (bool_or(col("source") == name).alias(name) for name in tables)
    return union_all(tagged).groupBy(key_col).agg(*flags)


def audit_split(split: Split) -> DataFrame:
    """Run six data quality checks on all rows and return ``check_name, violations, passed``.

    Failed checks do not raise. Unless the split is strict, ``items_known`` can fail on a correct
    split: an item may be known only from a training session dropped for having a single event.
    """
    train = split.train_sessions
    inputs = split.valid_inputs
    in_train = col("train")
    in_inputs = col("inputs")
    is_empty = length("events") == 0
    timestamps = array_compact("events.ts")

    def count_violations(df: DataFrame, **checks: Column) -> DataFrame:
        counts = df.agg(
            *(
                count_if(is_violation).alias(name)
                for name, is_violation in checks.items()
            )
        )
        return counts.unpivot([], list(checks), "check_name", "violations")

    session_flags = _build_membership_flags(
        "session", train=train, inputs=inputs, labels=split.valid_labels
    )
    item_flags = _build_membership_flags(
        "aid",
        train=flatten_events(train, ["aid"]),
        inputs=flatten_events(inputs, ["aid"]),
    )
    results = [
        count_violations(
            session_flags,
            ids_match=in_inputs != col("labels"),
            no_overlap=in_train & in_inputs,
        ),
        count_violations(train, train_not_empty=is_empty),
        count_violations(
            inputs,
            inputs_not_empty=is_empty,
            inputs_sorted=timestamps != sort_array(timestamps),
        ),
        count_violations(
            item_flags.dropna(subset="aid"), items_known=in_inputs & ~in_train
        ),
    ]
    return union_all(results).withColumn("passed", col("violations") == 0)


def label_coverage(labels: DataFrame) -> DataFrame:
    """Return one row counting the validation sessions with each label type and with no labels."""
    has_click, has_carts, has_orders = _label_flags()
    flags = {"click": has_click, "carts": has_carts, "orders": has_orders}
    return labels.agg(
        count("*").alias("sessions"),
        *(count_if(flag).alias(f"with_{name}") for name, flag in flags.items()),
        count_if(~(has_click | has_carts | has_orders)).alias("with_none"),
        *(
            percent(count_if(flag), count("*")).alias(f"pct_{name}")
            for name, flag in flags.items()
        ),
    )


def profile_split(split: Split) -> DataFrame:
    """Return row counts, null counts and session length statistics for each table."""

    def profile_table(df: DataFrame) -> DataFrame:
        value_col = df.columns[1]
        num_events = (
            array_size(value_col) if value_col == "events" else lit(None)
        ).cast("long")
        return df.agg(
            count("*").alias("n_rows"),
            count_if(col("session").isNull()).alias("null_sessions"),
            count_if(col(value_col).isNull()).alias("null_values"),
            F.min(num_events).alias("min_events"),
            avg(num_events).alias("mean_events"),
            F.max(num_events).alias("max_events"),
        )

    return per_dataset(profile_table, vars(split))
