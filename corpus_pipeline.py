"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last filter rows without changing the columns. Rows with a null ``doc_id`` are dropped by the first
stage that sees them, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.execution import materialize, repartition_small_scan
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.language import LanguageIdentifier, train_language_id_model
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.queries import pack_documents, read
from shoptrail.llm.tables import materialize_lookup

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top predicted language has a probability above 0.5.

    The model is trained on the input's ``lang`` labels, and unlabeled documents are scored too.
    Texts that are null, have no letters or use an unknown script are dropped. If training yields
    no languages, every text containing a letter is kept.
    """
    identifier = LanguageIdentifier.load(train_language_id_model(docs))
    is_known = col("text").rlike(r"\p{L}")
    if identifier.languages:
        is_known = identifier.predict("text")["score"] > MIN_LANGUAGE_SCORE
    return repartition_small_scan(docs).filter(col("doc_id").isNotNull() & is_known)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group.

    Near-duplicates share 80% of their five-word shingles. Texts without words never match and are
    kept.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null texts are kept. Rows with the same id are kept or dropped together.
    """
    matches = find_benchmark_passages(
        repartition_small_scan(docs), read(spark, sf_dir, "benchmark")
    )
    contaminated = materialize_lookup(
        matches.filter("n_hit > 0").select("doc_id"), "contaminated", 16
    )
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        contaminated, valid_docs["doc_id"] == contaminated["doc_id"], "anti"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, one row per chunk. A null text yields only its end token."""
    return pack_documents(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
