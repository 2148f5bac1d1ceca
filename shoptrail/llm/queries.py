"""Queries that run each corpus operator on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from shoptrail.execution import new_scratch_path, repartition_small_scan
from shoptrail.llm.cross_entropy import cross_entropy_difference
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.language import LanguageIdentifier, train_language_id_model
from shoptrail.llm.minhash import MinHashConfig
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.neighbours import find_nearest_neighbours
from shoptrail.llm.packing import chunk_documents, pack_pieces
from shoptrail.llm.site_templates import extract_main_text
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokens import tokenize, tokenizer_file
from shoptrail.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from shoptrail.sources.parquet import table_path

SEQUENCE_TOKENS = 4096

URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    return find_near_duplicates(
        repartition_small_scan(read(spark, data_dir, "documents")),
        MinHashConfig(shingle_words=4),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    identifier = LanguageIdentifier.load(
        train_language_id_model(documents.filter(~held_out))
    )
    predictions = repartition_small_scan(documents).select(
        "doc_id", held_out.alias("held_out"), identifier.predict("text").alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    in_domain = read(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(
        repartition_small_scan(read(spark, data_dir, "documents")), in_domain
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token id checksum."""
    tokens = tokenize(
        documents, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    pieces = chunk_documents(tokens, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_documents(repartition_small_scan(read(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(repartition_small_scan(read(spark, data_dir, "pages")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to ``URL_RULES``."""
    return classify_urls(
        read(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items matched."""
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    return find_benchmark_passages(
        documents, read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize their contents."""
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    tokens = tokenize(
        documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(tokens, output_dir)
    reloaded = read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
