"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are fitted: a target model on selected documents and a background model on all
documents. They share a vocabulary (the words that occur at least twice in the target) and use the
same smoothing::

    P(w | v) = (count(v w) + prior * P(w)) / (count(v) + prior)
    P(w)     = (count(w) + 1) / (tokens + vocabulary size)

Background counts are scaled down to the target's size, so that both models are smoothed equally.
Scoring is leave-one-out: a token's own occurrence is excluded from the counts that score it.
Otherwise each model would only reward the documents that it has memorised.

A token's loss is the sum of a unigram term and a bigram term, and the latter is zero for a bigram
that occurs once. Both models can therefore be stored in one table of features and their losses,
and scoring is a join against it. The most frequent features are shipped in the task closure for
map-side lookup, which also keeps hot keys out of that join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    rint,
    struct,
    when,
)

from shoptrail.execution import materialize
from shoptrail.llm.batches import (
    WHITE_SPACE,
    to_binary_array,
    hash_strings,
    offsets_to_segment_ids,
    flatten_text_bytes,
    split_batches,
    split_words,
)
from shoptrail.llm.tables import (
    materialize_lookup,
    materialize_and_sum,
    select_id_and_text,
    with_exclusive_prefix_sum,
)

_SEPARATORS = WHITE_SPACE + b'.,;:!?"()'

# Reserved token IDs for the document boundary and out-of-vocabulary words.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2

# A unigram feature is the word ID. A bigram packs its first word's ID + 1 into the high 32 bits.
_WORD_FEATURES = 2**32

# Losses are fixed-point multiples of this many bits, so that their sums do not depend on row order.
_LOSS_UNIT = 2.0**-16
_LOSS_COLUMNS = ("background", "inside_target", "outside_target")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and per-text token offsets."""
    words, offsets = split_words(texts, _SEPARATORS)
    return (
        hash_strings(words.dictionary).view(np.int64),
        words.indices.to_numpy(),
        offsets,
    )


def _build_vocabulary(target: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Return the frequency-ranked ``word, id`` table for words meeting ``min_count``, and its size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=2**22):
            words, word_indices, _ = _word_hashes(batch["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(word_indices)})

    counts = target.select("text").mapInArrow(count_words, "word BIGINT, count BIGINT")
    counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
    ranked = with_exclusive_prefix_sum(counts, [desc("count"), "word"], 1, "rank")
    return materialize_and_sum(
        ranked.select("word", (col("rank") + _FIRST_WORD).alias("id")), "vocabulary"
    )


def _encode_texts(
    texts: DataFrame, vocabulary: DataFrame, vocab_size: int, max_lookup_size: int
) -> DataFrame:
    """Encode texts as ``doc_id, in_target, ids``, with 32-bit token IDs ending in ``_BOUNDARY``.

    The ``max_lookup_size`` most frequent words are looked up map-side. The rest are joined in.
    """
    is_common = col("id") < max_lookup_size + _FIRST_WORD
    common_index = pd.Index(
        vocabulary.where(is_common).toArrow().sort_by("id")["word"].to_numpy()
    )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, word_indices, offsets = _word_hashes(batch["text"])
            tokens = {
                "doc_id": batch["doc_id"].take(offsets_to_segment_ids(offsets)),
                "word": words[word_indices],
            }
            yield pa.record_batch(tokens).filter(
                (common_index.get_indexer(words) < 0)[word_indices]
            )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, word_indices, offsets = _word_hashes(batch["text"])
            ranks = common_index.get_indexer(words)
            rare_ids = dict(
                zip(*(field.to_pylist() for field in batch["rare"].flatten().flatten()))
            )
            ids = np.where(
                ranks < 0,
                pd.Series(words).map(rare_ids).fillna(_UNKNOWN),
                ranks + _FIRST_WORD,
            )
            ids = np.insert(ids.astype(np.int32)[word_indices], offsets[1:], _BOUNDARY)
            ids = to_binary_array(ids, offsets + np.arange(len(offsets)))
            yield batch.select(["doc_id", "in_target"]).append_column("ids", ids)

    if vocab_size > max_lookup_size:
        rare_words = texts.mapInArrow(extract_rare_words, "doc_id BIGINT, word BIGINT")
        rare_by_doc = rare_words.join(vocabulary.where(~is_common), "word").groupBy(
            "doc_id"
        )
        texts = texts.join(
            rare_by_doc.agg(collect_set(struct("word", "id")).alias("rare")),
            "doc_id",
            "left",
        )
    else:
        texts = texts.withColumn(
            "rare", lit(None).cast("ARRAY<STRUCT<word BIGINT, id BIGINT>>")
        )
    return materialize(
        texts.mapInArrow(encode, "doc_id BIGINT, in_target BOOLEAN, ids BINARY"),
        "word-ids",
    )


def _extract_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return every token's unigram and bigram features, and per-document offsets into them."""
    data, offsets = flatten_text_bytes(batch["ids"])
    ids = data.view(np.int32).astype(np.int64)
    bigrams = (np.roll(ids, 1) + 1) * _WORD_FEATURES + ids
    return np.column_stack([ids, bigrams]).ravel(), offsets // 2


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids", 2**22):
        features, offsets = _extract_features(batch)
        distinct, background = np.unique(features, return_counts=True)
        in_target = np.repeat(
            batch["in_target"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        target = np.bincount(
            np.searchsorted(distinct, np.sort(features[in_target])),
            minlength=len(distinct),
        )
        yield pa.record_batch(
            {"feature": distinct, "target": target, "count": background}
        )


def _feature_loss(
    count_col: str,
    num_tokens: int,
    held_out: int,
    scale: float,
    prior: float,
    vocab_size: int,
) -> Column:
    """Return a feature's loss term under one model, excluding ``held_out`` occurrences.

    Every token is predicted once and used as context once, so the unigram term accounts for both.
    """
    feature_count, word_count = (
        greatest(col(name) - held_out, lit(0)) * scale
        for name in (count_col, f"word_{count_col}")
    )
    pseudocount = (
        prior * (word_count + 1) / (max(num_tokens - held_out, 0) * scale + vocab_size)
    )
    bits = when(
        col("feature") < _WORD_FEATURES, log2((word_count + prior) / pseudocount)
    )
    return rint(
        bits.otherwise(-log2(1 + feature_count / pseudocount)) / _LOSS_UNIT
    ).cast("int")


def _fit_feature_losses(
    sequences: DataFrame, vocab_size: int, prior: float
) -> DataFrame:
    """Return ``feature, count`` and the three loss columns for unigrams and repeated bigrams."""
    counts = sequences.mapInArrow(
        _count_features, "feature BIGINT, target BIGINT, count BIGINT"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("target", "count"))
    )
    is_unigram = col("feature") < _WORD_FEATURES
    counts = materialize(counts.where(is_unigram | (col("count") > 1)), "ngram-counts")

    unigrams = counts.where(is_unigram).toDF("word", "word_target", "word_count")
    target_tokens, total_tokens = (
        total or 0
        for total in unigrams.groupBy().sum("word_target", "word_count").first()
    )
    losses = (
        _feature_loss(
            "count",
            total_tokens,
            1,
            target_tokens / total_tokens if target_tokens else 1.0,
            prior,
            vocab_size,
        ),
        _feature_loss("target", target_tokens, 1, 1.0, prior, vocab_size),
        _feature_loss("target", target_tokens, 0, 1.0, prior, vocab_size),
    )
    counts = counts.withColumn("word", col("feature") % _WORD_FEATURES).join(
        unigrams, "word"
    )
    loss_cols = (loss.alias(name) for name, loss in zip(_LOSS_COLUMNS, losses))
    return materialize(counts.select("feature", "count", *loss_cols), "ngram-losses")


def _top_features_filter(model: DataFrame, limit: int) -> Column:
    """Return a predicate on ``count`` selecting at most ``limit`` of the most frequent features."""
    bucket = floor(4 * log2("count"))
    for cutoff, num_features in sorted(
        model.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        limit -= num_features
        if limit < 0:
            return bucket > cutoff
    return lit(True)


def _document_losses(
    sequences: DataFrame, model: DataFrame, max_lookup_size: int
) -> DataFrame:
    """Return ``doc_id, in_target, n_tokens`` with summed ``target`` and ``background`` losses."""
    is_common = _top_features_filter(model, max_lookup_size)
    lookup = model.where(is_common).drop("count").toArrow()
    common_index = pd.Index(lookup["feature"].to_numpy())
    losses = {
        name: np.append(lookup[name].to_numpy(), np.int32(0)) for name in _LOSS_COLUMNS
    }

    def sum_common_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            features, offsets = _extract_features(batch)
            row_indices = common_index.get_indexer(features)
            batch = batch.drop_columns("ids").append_column(
                "n_tokens", pa.array(np.diff(offsets) // 2)
            )
            for name, loss in losses.items():
                batch = batch.append_column(
                    name,
                    pa.array(
                        np.add.reduceat(loss[row_indices], offsets[:-1], dtype="i8")
                    ),
                )
            yield batch

    def extract_rare_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            features, offsets = _extract_features(batch)
            is_rare = common_index.get_indexer(features) < 0
            documents = batch.drop_columns("ids").take(
                offsets_to_segment_ids(offsets)[is_rare]
            )
            yield documents.append_column("feature", pa.array(features[is_rare]))

    key_schema = "doc_id BIGINT, in_target BOOLEAN"
    totals_schema = ", ".join(f"{name} BIGINT" for name in ("n_tokens", *_LOSS_COLUMNS))
    rare_features = sequences.mapInArrow(
        extract_rare_features, f"{key_schema}, feature BIGINT"
    )
    rare_features = rare_features.join(
        model.where(~is_common).hint("shuffle_hash"), "feature"
    )
    loss_terms = sequences.mapInArrow(
        sum_common_losses, f"{key_schema}, {totals_schema}"
    ).union(rare_features.select("doc_id", "in_target", lit(0), *_LOSS_COLUMNS))
    target_loss = when(col("in_target"), col("inside_target")).otherwise(
        col("outside_target")
    )
    return loss_terms.groupBy("doc_id", "in_target").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(target_loss).alias("target"),
        F.sum("background").alias("background"),
    )


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    min_count: int = 2,
    prior: float = 1000.0,
    shipped_features: int = 1_000_000,
) -> DataFrame:
    """Score all documents by their cross-entropy difference.

    Returns ``doc_id, in_target, n_tokens, target_entropy, background_entropy, score``.

    ``target`` lists the ``doc_id`` of each in-domain document. Entropies are in bits per token, and
    ``score`` is target entropy minus background entropy: lower means more similar to the target.
    Text is ASCII-lowercased and split on ASCII whitespace and sentence punctuation. At most
    ``shipped_features`` words or features are collected to the driver; this limit does not affect
    the result.

    The end of a document counts as a token, so a null or empty text has one token. Rows with a null
    ID are dropped. Rows that share an ID are all counted, and scored together as one document. If
    the target is empty, every word is out of vocabulary.
    """
    target_ids = target.select("doc_id").distinct().withColumn("in_target", lit(True))
    texts = select_id_and_text(documents).join(
        materialize_lookup(target_ids, "target-ids", 16), "doc_id", "left"
    )
    texts = texts.fillna({"in_target": False})
    vocabulary, vocab_size = _build_vocabulary(texts.where("in_target"), min_count)
    if vocab_size + _FIRST_WORD >= 2**31:
        raise ValueError(
            f"{vocab_size} words are too many for 32-bit ids; raise min_count"
        )
    sequences = _encode_texts(texts, vocabulary, vocab_size, shipped_features)
    losses = _document_losses(
        sequences,
        _fit_feature_losses(sequences, vocab_size + _FIRST_WORD, prior),
        shipped_features,
    )

    per_token_scale = _LOSS_UNIT / col("n_tokens")
    return losses.select(
        "doc_id",
        "in_target",
        "n_tokens",
        (col("target") * per_token_scale).alias("target_entropy"),
        (col("background") * per_token_scale).alias("background_entropy"),
        ((col("target") - col("background")) * per_token_scale).alias("score"),
    )
