"""Plans that train models on historical sessions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import new_scratch_path
from shoptrail.jobs.history import learn_vectors, segment_sessions, train_model
from shoptrail.plans.validation import materialize_split
from shoptrail.sources.parquet import table_path


def cluster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into heavy browser, quick buyer and window shopper segments."""
    history_path = table_path(data_dir, "history_sessions")
    return segment_sessions(spark, history_path, new_scratch_path(spark, "segments"))


def train_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train item embeddings so that co-visited items have similar vectors."""
    history_path = table_path(data_dir, "history_sessions")
    return learn_vectors(spark, history_path, new_scratch_path(spark, "embeddings"))


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sequence model, returning its validation scores and training losses."""
    return train_model(
        spark,
        materialize_split(spark, data_dir),
        new_scratch_path(spark, "sequence-model"),
    )
