"""Near-duplicate document clustering using MinHash LSH candidates filtered by odd sketches.

Documents with identical shingle sets are deduplicated first. A candidate pair shares an LSH bucket,
must pass the sketch filter, and is then verified on its full shingle sets. Two steps avoid
enumerating all pairs in a bucket:

1. Each member is compared with the bucket's centre. This connects a cluster of near duplicates of
   any size with a few comparisons per member.
2. Of the remaining pairs, only those spanning different clusters can change the result. They are
   generated by a salted join that applies the sketch filter. Members of oversized buckets (caused
   by a shared passage, for example) are joined on their rarest shingles instead, at least one of
   which any similar pair must share (the prefix and positional filters of Xiao et al., 2008).

Both optimizations are exact: they skip only pairs that are already connected or cannot be similar.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
    struct,
    xxhash64,
)

from shoptrail.execution import materialize, run_concurrently
from shoptrail.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_batches,
)
from shoptrail.llm.components import connected_components
from shoptrail.llm.minhash import MinHashConfig
from shoptrail.llm.tables import (
    first_per_key,
    materialize_lookup,
    salt_key,
    materialize_and_sum,
    select_id_and_text,
)
from shoptrail.operators.ordering import union_all


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``first, second`` ID pairs to their document rows, as structs ``a`` and ``b``."""
    doc_structs = documents.select("doc_id", struct("*"))
    return pairs.join(doc_structs.toDF("first", "a"), "first").join(
        doc_structs.toDF("second", "b"), "second"
    )


def _is_candidate_pair(minhash: MinHashConfig, max_overlap_col: str) -> Column:
    """Check whether ``a`` and ``b`` pass both the overlap upper bound and the sketch filter."""
    max_overlap = least(f"a.{max_overlap_col}", f"b.{max_overlap_col}")
    min_union = col("a.n_shingles") + col("b.n_shingles") - max_overlap
    within_distance = (
        minhash.distance(col("a.sketch"), col("b.sketch")) <= minhash.max_distance()
    )
    return (100 * max_overlap >= minhash.percent * min_union) & within_distance


def _confirmed(
    pairs: DataFrame, suspects: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold on their full, unhashed shingle sets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=8)
        def get_shingles(text: bytes) -> set[tuple]:
            words = text.lower().split()
            width = min(minhash.shingle_words, len(words))
            return set(zip(*(words[shift:] for shift in range(width))))

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            left = get_shingles(left.as_py())
            right = get_shingles(right.as_py())
            overlap = len(left & right)
            return 100 * overlap >= minhash.percent * (len(left) + len(right) - overlap)

        for batch in batches:
            is_match = pa.array(map(is_similar, batch["a"], batch["b"]), pa.bool_())
            yield batch.select(["first", "second"]).filter(is_match)

    text_cols = (col(f"{side}.text").cast("binary").alias(side) for side in "ab")
    pairs = _join_pair_documents(pairs, suspects.select("doc_id", "text")).select(
        "first", "second", *text_cols
    )
    return pairs.mapInArrow(verify_pairs, "first BIGINT, second BIGINT")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``bucket`` has multiple documents, and add the bucket ``size``."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return entries.join(materialize(sizes, "bucket-sizes"), "bucket")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, size, company`` for buckets with multiple documents.

    ``company`` is a centrality score: the total size of a document's buckets. It is highest for the
    document that matches its cluster in the most bands, usually the original of the copies.
    """
    members = _drop_singleton_buckets(
        sketches.select("doc_id", explode("buckets").alias("bucket"))
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return materialize(members.withColumn("company", centrality), "bucket-members")


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, size, centre`` for every member except each bucket's centre."""
    centre_id = F.min(struct(-col("company"), "doc_id"))["doc_id"]
    centres = materialize(
        members.groupBy("bucket").agg(centre_id.alias("centre")), "bucket-centres"
    )
    non_centres = (
        members.join(centres, "bucket").filter("doc_id != centre").drop("company")
    )
    return materialize(non_centres, "bucket-others")


def _candidate_documents(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``doc_id, n_shingles, sketch, text`` for documents that share a bucket."""
    ids = materialize_lookup(members.select("doc_id").distinct(), "suspect-ids", 16)
    keys = ["doc_id", "text_hash"]
    candidates = first_per_key(texts.join(ids, "doc_id", "semi"), keys, keys)
    candidates = candidates.join(sketches.join(ids, "doc_id", "semi"), keys)
    return materialize(
        candidates.select("doc_id", "n_shingles", "sketch", "text"), "suspects"
    )


def _rare_shingle_buckets(documents: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Bucket documents by their rarest shared shingles, returning ``bucket, doc_id, shareable``.

    Given the rarest shingle two documents share, their overlap can include only that shingle and
    more frequent ones. ``shareable`` is this upper bound on the overlap; a shingle is not used as
    a bucket if the bound is too low to meet the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            rows = batch.drop_columns("text").take(
                offsets_to_segment_ids(
                    sizes_to_offsets([len(hashes) for hashes in shingle_sets])
                )
            )
            yield rows.append_column(
                "bucket", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    entries = documents.select("doc_id", "n_shingles", "text").mapInArrow(
        explode_shingles, "doc_id BIGINT, n_shingles BIGINT, bucket BIGINT"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("size"), "bucket")
    return (
        _drop_singleton_buckets(entries)
        .withColumn("shareable", row_number().over(frequency_window))
        .filter(100.0 * col("shareable") >= minhash.percent * col("n_shingles"))
        .select("bucket", "doc_id", "shareable")
    )


def _unresolved_bucket_members(
    non_centres: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``bucket, doc_id, size, group`` rows for multi-cluster buckets, and the row count."""
    members = non_centres.filter("size > 2").join(clusters, "doc_id", "left")
    members = members.select(
        "bucket", "doc_id", "size", coalesce("component_id", "doc_id").alias("group")
    )
    mixed_buckets = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    mixed_buckets = materialize(
        mixed_buckets.filter("mixed").select("bucket"), "mixed-buckets"
    )
    return materialize_and_sum(members.join(mixed_buckets, "bucket"), "undecided")


def _refine_candidate_buckets(
    unresolved: DataFrame, suspects: DataFrame, minhash: MinHashConfig, crowd: int
) -> DataFrame:
    """Replace oversized LSH buckets with rare-shingle buckets.

    Returns ``bucket, doc_id, group, n_shingles, sketch, shareable``.
    """
    is_oversized = col("size") > crowd
    documents = unresolved.groupBy("doc_id", "group").agg(
        bool_or(is_oversized).alias("in_crowd")
    )
    documents = materialize(documents.join(suspects, "doc_id"), "undecided-documents")
    entries = unresolved.filter(~is_oversized).select("bucket", "doc_id")
    entries = union_all(
        [entries, _rare_shingle_buckets(documents.filter("in_crowd"), minhash)]
    )
    entries = entries.join(documents.drop("text", "in_crowd"), "doc_id")
    max_overlap = coalesce("shareable", "n_shingles")
    return materialize(entries.withColumn("shareable", max_overlap), "contenders")


def _pairs_across_groups(
    candidates: DataFrame, minhash: MinHashConfig, part_rows: int
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different clusters.

    One side of the join excludes the bucket's largest cluster. ``max_match_size`` is the size of
    the largest shingle set a member could match; rows that cannot match the other side under this
    bound are filtered out before the join.
    """
    max_match_size = expr(
        f"shareable * {100 + minhash.percent} div {minhash.percent} - n_shingles"
    )
    cluster_stats = candidates.groupBy("bucket", "group").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        F.min("smallest").alias("smallest"),
        ceil(F.sum("count") / part_rows).alias("member_parts"),
    )
    members = materialize(
        candidates.join(materialize(bucket_stats, "bucket-groups"), "bucket"), "members"
    )
    probes = members.filter(
        (col("group") != col("largest")) & (max_match_size >= col("smallest"))
    )
    probe_stats = probes.groupBy("bucket").agg(
        ceil(F.count("*") / part_rows).alias("outsider_parts"),
        F.max(max_match_size).alias("widest_reach"),
    )
    probe_stats = materialize(probe_stats, "bucket-plans")
    probes = probes.join(probe_stats, "bucket")
    members = members.join(probe_stats, "bucket").filter("n_shingles <= widest_reach")
    a = salt_key(probes, "bucket", "doc_id", "outsider_parts", "member_parts").alias(
        "a"
    )
    b = salt_key(members, "bucket", "doc_id", "member_parts", "outsider_parts").alias(
        "b"
    )
    is_canonical_order = expr("b.group = b.largest OR a.group < b.group")
    pairs = a.join(b, "bucket").filter(
        is_canonical_order & _is_candidate_pair(minhash, "shareable")
    )
    id_cols = "a.doc_id", "b.doc_id"
    return pairs.select(
        greatest(*id_cols).alias("first"), least(*id_cols).alias("second")
    ).distinct()


def _cluster_shingle_sets(
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHashConfig,
    crowd: int,
    part_rows: int,
) -> DataFrame:
    """Return ``doc_id, component_id`` for each distinct shingle set connected to a smaller ID."""
    members = _bucket_members(sketches)
    non_centres, candidates = run_concurrently(
        sketches.sparkSession,
        lambda: _pair_with_centres(members),
        lambda: _candidate_documents(members, sketches, texts),
    )
    centre_pairs = (
        non_centres.select("doc_id", "centre").distinct().toDF("first", "second")
    )
    centre_pairs = _join_pair_documents(centre_pairs, candidates.drop("text")).filter(
        _is_candidate_pair(minhash, "n_shingles")
    )
    edges = _confirmed(centre_pairs.select("first", "second"), candidates, minhash)
    clusters = connected_components(materialize(edges, "links"))

    unresolved, count = _unresolved_bucket_members(non_centres, clusters)
    if not count:
        return clusters
    pairs = _pairs_across_groups(
        _refine_candidate_buckets(unresolved, candidates, minhash, crowd),
        minhash,
        part_rows,
    )
    edges, count = materialize_and_sum(_confirmed(pairs, candidates, minhash), "links")
    return connected_components(clusters.union(edges)) if count else clusters


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    crowd: int = 16,
    part_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for documents with ``doc_id, text``.

    Text is split on ASCII whitespace, and matching is ASCII case-insensitive. ``component_id`` is
    the smallest ID in a connected component of similar pairs, and ``kept`` flags that document.
    ``crowd`` is the size above which a bucket is treated as oversized, and ``part_rows`` is the
    target number of rows per salted sub-bucket; neither affects the result.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null ID are
    dropped. Rows with the same ID are deduplicated, keeping the text with the smallest
    ``xxhash64``.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    sketches = materialize(
        first_per_key(minhash.sketch(texts), ["doc_id"], ["text_hash"]), "sketches"
    )
    distinct_sketches = materialize(
        first_per_key(sketches.filter("n_shingles > 0"), ["digest"], ["doc_id"]), "sets"
    )
    clusters = _cluster_shingle_sets(
        distinct_sketches, texts, minhash, crowd, part_rows
    )

    component_id = coalesce("component_id", "doc_id")
    component_by_digest = distinct_sketches.join(clusters, "doc_id", "left").select(
        "digest", component_id.alias("component_id")
    )
    return sketches.join(component_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, preserving all columns."""
    canonical_ids = (
        find_near_duplicates(documents, minhash).filter("kept").select("doc_id")
    )
    return first_per_key(documents, ["doc_id"], [xxhash64("text")]).join(
        canonical_ids, "doc_id", "semi"
    )
