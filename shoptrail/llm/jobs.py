"""Batch jobs and command-line interface for the corpus operators.

Inputs are paths to Parquet tables. ``output`` must not exist: jobs never overwrite data.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.cli import add_batch_commands
from shoptrail.execution import repartition_small_scan
from shoptrail.llm.cross_entropy import cross_entropy_difference
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.language import LanguageIdentifier, train_language_id_model
from shoptrail.llm.minhash import MinHashConfig
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.neighbours import find_nearest_neighbours
from shoptrail.llm.packing import build_sequences, chunk_documents, pack_pieces
from shoptrail.llm.site_templates import extract_main_text
from shoptrail.llm.tables import select_id_and_text
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokens import tokenize
from shoptrail.llm.url_filter import classify_urls
from shoptrail.llm.web_archives import convert_arc_to_warc


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(path))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def convert_archives(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Convert a directory of ARC files to WARC, and count the records and corrupt segments."""
    return (
        convert_arc_to_warc(spark, archives, output)
        .groupBy("record_type", "problem")
        .count()
    )


def judge_pages(spark: SparkSession, pages: str, rules: str, output: str) -> DataFrame:
    """Classify page URLs using a table of ``verdict, host, path`` rules and write the verdicts."""
    return _write_and_reload(
        classify_urls(spark.read.parquet(pages), spark.read.parquet(rules)), output
    )


def extract_texts(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write each page's main text as a document, renaming ``page_id`` to ``doc_id``."""
    texts = extract_main_text(_read_parquet(spark, pages))
    return _write_and_reload(texts.withColumnRenamed("page_id", "doc_id"), output)


def store_language_model(
    spark: SparkSession, documents: str, output: str, documents_per_language: int = 1000
) -> DataFrame:
    """Train and save a language identification model from documents with ``lang, text``."""
    return _write_and_reload(
        train_language_id_model(spark.read.parquet(documents), documents_per_language),
        output,
    )


def tag_languages(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Write each document's ``lang`` and ``score`` as predicted by a saved model."""
    prediction = LanguageIdentifier.load(spark.read.parquet(model)).predict("text")
    tagged_docs = select_id_and_text(_read_parquet(spark, documents)).select(
        "doc_id", prediction.alias("guess")
    )
    return _write_and_reload(tagged_docs.select("doc_id", "guess.*"), output)


def deduplicate(
    spark: SparkSession, documents: str, output: str, shingle_words: int = 5
) -> DataFrame:
    """Write one document per near-duplicate cluster, preserving all columns."""
    return _write_and_reload(
        drop_near_duplicates(
            _read_parquet(spark, documents), MinHashConfig(shingle_words)
        ),
        output,
    )


def find_contamination(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = 10,
) -> DataFrame:
    """Write the matched spans and benchmark item IDs for each contaminated document."""
    items = spark.read.parquet(benchmark)
    matches = find_benchmark_passages(
        _read_parquet(spark, documents), items, window_words
    )
    return _write_and_reload(matches.filter(col("n_hit") > 0), output)


def score_documents(
    spark: SparkSession, documents: str, target: str, output: str
) -> DataFrame:
    """Write cross-entropy difference scores, treating each target ``doc_id`` as in-domain."""
    target_ids = spark.read.parquet(target)
    return _write_and_reload(
        cross_entropy_difference(_read_parquet(spark, documents), target_ids), output
    )


def find_neighbours(
    spark: SparkSession, embeddings: str, queries: str, output: str, k: int = 20
) -> DataFrame:
    """Write the top ``k`` embeddings by inner product for each query vector."""
    result = find_nearest_neighbours(
        spark.read.parquet(embeddings), spark.read.parquet(queries), k
    )
    return _write_and_reload(result.neighbours, output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    output: str,
    capacity: int = 4096,
) -> DataFrame:
    """Tokenize documents and write all tokens as packed, padded training sequences."""
    chunks = chunk_documents(
        tokenize(_read_parquet(spark, documents), tokenizer, end_id), capacity
    )
    return _write_and_reload(
        build_sequences(pack_pieces(chunks, capacity), capacity, pad_id), output
    )


def store_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> DataFrame:
    """Tokenize documents and write the token IDs as compact binary files."""
    write_token_files(
        tokenize(_read_parquet(spark, documents), tokenizer, end_id), output
    )
    return read_token_files(spark, output)


JOBS = {
    "convert-archives": convert_archives,
    "judge-urls": judge_pages,
    "extract-texts": extract_texts,
    "learn-languages": store_language_model,
    "tag-languages": tag_languages,
    "deduplicate": deduplicate,
    "find-contamination": find_contamination,
    "score": score_documents,
    "find-neighbours": find_neighbours,
    "pack": pack_sequences,
    "store-tokens": store_tokens,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory and all other Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    add_batch_commands(
        parser.add_subparsers(dest="command", required=True, metavar="job"), JOBS
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.builder.appName(f"shoptrail.llm {command}").getOrCreate()
    JOBS[command](spark, **options).show(truncate=60)
