"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's vocabulary is
scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean over
its known n-grams, using the longest n-gram size with a match. A language that lacks a feature
receives a fixed penalty for it.

A word is a lowercased sequence of Unicode letters and their combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    left,
    lit,
    log10,
    log1p,
    make_valid_utf8,
    sequence,
    split,
    xxhash64,
)

from shoptrail.execution import materialize
from shoptrail.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    hash_strings,
    offsets_to_segment_ids,
    flatten_text_bytes,
    split_batches,
    split_words,
    window_hashes,
)
from shoptrail.llm.tables import first_per_key, materialize_lookup, use_small_batches

UNDETERMINED = "und"

_WORD_FEATURE_SIZE = 0
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a word list, each occurrence's index in it, and per-text offsets into the indices."""
    tokens, offsets = split_words(texts, _ASCII_NON_LETTERS)
    lowercased = pc.utf8_lower(tokens.dictionary.cast(pa.string()))
    normalized = pc.replace_substring_regex(lowercased, r"^\pM+|[^\pL\pM]\PL*", " ")
    parts = pc.split_pattern(normalized, " ")
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    word_offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    codes = tokens.indices.to_numpy()
    token_idx, word_idx = expand_ranges(word_offsets[codes], word_offsets[codes + 1])
    return parts.values.filter(is_word), word_idx, np.searchsorted(token_idx, offsets)


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the source string index of each."""
    text = flatten_text_bytes(strings)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, offsets_to_segment_ids(
        sizes_to_offsets(pc.utf8_length(strings).to_numpy())
    )


def _prefilter_smallest_hashes(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Return a small superset of each language's ``sample_size`` smallest hashes.

    Expects distinct ``lang, draw`` rows, where ``draw`` is a uniform hash. A log-scale histogram of
    the hashes has about 250 bins, and including the cutoff bin exceeds ``sample_size`` by at most
    about 20%, regardless of how many rows the language has.
    """
    join_keys = ["lang", "level"]
    hash_bin = floor(4 * log1p(col("draw") + 2.0**63))
    hashes = materialize(hashes.withColumn("level", hash_bin), "language-draws")
    count_below = F.sum("count").over(
        Window.partitionBy("lang").orderBy("level")
    ) - col("count")
    bins = (
        hashes.groupBy(join_keys)
        .count()
        .withColumn("below", count_below)
        .where(col("below") < sample_size)
    )
    return hashes.join(
        materialize_lookup(bins, "language-levels", 48), join_keys, "semi"
    ).drop("level")


def _sample_training_texts(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the smallest hashes."""
    keys = ["lang", "draw"]
    texts = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    texts = texts.withColumn("draw", xxhash64("text"))
    candidates = _prefilter_smallest_hashes(texts.select(keys).distinct(), sample_size)
    sampled_hashes = first_per_key(candidates, ["lang"], ["draw"], sample_size)
    sampled_texts = texts.join(
        materialize_lookup(sampled_hashes, "language-sample", 32), keys, "semi"
    )
    return first_per_key(sampled_texts, keys, keys).select(
        "lang", make_valid_utf8("text").alias("text")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, word_idx, offsets = _extract_words(batch["text"])
        occurrences = pa.table(
            {
                "lang": batch["lang"].take(offsets_to_segment_ids(offsets)),
                "word": words.take(word_idx),
            }
        )
        counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def train_language_id_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    longest_ngram: int = 5,
    features_per_table: int = 20_000,
) -> DataFrame:
    """Train a model (``lang, size, feature, log_frequency``) on documents with ``lang, text``.

    ``size`` is the n-gram length, or 0 for a whole word. Training uses at most
    ``documents_per_language`` distinct full texts per language and keeps the
    ``features_per_table`` most frequent features per language and size. Rows with a null text or
    language are ignored.
    """
    use_small_batches(labelled_docs.sparkSession)
    sample = _sample_training_texts(labelled_docs, documents_per_language)
    sample = sample.repartition(
        labelled_docs.sparkSession.sparkContext.defaultParallelism
    )
    word_counts = sample.mapInArrow(
        _count_words, "lang STRING, word STRING, count BIGINT"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))

    size = col("size")
    characters = col("characters")
    ngram_features = (
        word_counts.withColumn(
            "characters", split(concat(lit(" "), "word", lit(" ")), "")
        )
        .withColumn("first", explode(sequence(lit(1), F.size(characters))))
        .withColumn("characters", F.slice(characters, col("first"), longest_ngram))
        .withColumns(
            {"stretch": concat_ws("", characters), "longest": F.size(characters)}
        )
        .withColumn("size", explode(sequence(lit(1), "longest")))
        .select("lang", size, left("stretch", size).alias("feature"), "count")
        .where(col("feature") != " ")
    )
    word_features = word_counts.select(
        "lang",
        lit(_WORD_FEATURE_SIZE).alias("size"),
        col("word").alias("feature"),
        "count",
    )
    feature_counts = (
        ngram_features.union(word_features)
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("lang", "size"))
    log_frequencies = feature_counts.select(
        "lang", "size", "feature", log10(col("count") / total).alias("log_frequency")
    )
    return first_per_key(
        log_frequencies,
        ["lang", "size"],
        [desc("log_frequency"), "feature"],
        features_per_table,
    )


@dataclass(frozen=True)
class _FeatureTable:
    """Lookup table for features of one size, with per-language scores relative to the penalty."""

    keys: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, language_ids: np.ndarray, gains: np.ndarray) -> Self:
        order = np.argsort(keys)
        unique_keys, counts = np.unique(keys, return_counts=True)
        return cls(
            pd.Index(unique_keys),
            sizes_to_offsets(counts),
            language_ids[order],
            gains[order],
        )

    def score(
        self, keys: np.ndarray, word_idx: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean over known features to ``scores``; return a mask of scored words."""
        feature_idx = self.keys.get_indexer(keys)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        match_counts = np.bincount(word_idx, minlength=scores.shape[1])
        match_idx, entry_idx = expand_ranges(
            self.bounds[feature_idx], self.bounds[feature_idx + 1]
        )
        flat_idx = self.languages[entry_idx] * scores.shape[1] + word_idx[match_idx]
        np.add.at(
            scores.ravel(),
            flat_idx,
            self.gains[entry_idx] / match_counts[word_idx[match_idx]],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model from :func:`train_language_id_model`, in a form that can be serialized to tasks."""

    languages: list[str]
    tables: dict[int, _FeatureTable]

    @classmethod
    def load(
        cls, model: DataFrame, penalty: float = 7.0, max_features: int = 5_000_000
    ) -> Self:
        """Collect a model of at most ``max_features`` rows. ``penalty`` is in log10 units."""
        rows = model.limit(max_features + 1).toArrow().combine_chunks()
        if len(rows) > max_features:
            raise ValueError(
                f"The model has over {max_features} features; keep fewer per table"
            )
        languages = sorted(pc.unique(rows["lang"]).to_pylist())
        tables = {}
        for size in pc.unique(rows["size"]).to_pylist():
            table = rows.filter(pc.field("size") == size)
            features = table["feature"].combine_chunks()
            if size == _WORD_FEATURE_SIZE:
                keys = hash_strings(features)
            else:
                keys = window_hashes(_code_points(features)[0], size)[::size]
            language_ids = (
                pc.index_in(table["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            gains = np.maximum(penalty + table["log_frequency"].to_numpy(), 0)
            tables[size] = _FeatureTable.of(keys, language_ids, gains)
        return cls(languages, tables)

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix of shape (languages, words); higher means more likely."""
        scores = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        pending = pending[
            ~self.tables[_WORD_FEATURE_SIZE].score(hash_strings(words), pending, scores)
        ]
        for size in sorted(self.tables.keys() - {_WORD_FEATURE_SIZE}, reverse=True):
            padded = pc.binary_join_element_wise("", words.take(pending), "", " ")
            code_points, word_idx = _code_points(padded)
            ngrams = window_hashes(code_points, size)
            within_word = np.flatnonzero(
                word_idx[: len(ngrams)] == word_idx[size - 1 :]
            )
            is_scored = self.tables[size].score(
                ngrams[within_word], pending[word_idx[within_word]], scores
            )
            pending = pending[~is_scored[pending]]
        return scores

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            words, word_idx, offsets = _extract_words(texts)
            nonempty_idx = np.flatnonzero(np.diff(offsets))
            totals = np.array(
                [
                    np.add.reduceat(word_scores[word_idx], offsets[nonempty_idx])
                    for word_scores in self._score_words(words)
                ]
            )
            log_ratios = (totals - totals.max(axis=0)) / np.sqrt(
                np.diff(offsets)[nonempty_idx]
            )
            labels[nonempty_idx] = np.array(self.languages, object)[
                totals.argmax(axis=0)
            ]
            confidence[nonempty_idx] = totals.any(axis=0) / (10**log_ratios).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), confidence], ["lang", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Predict the language of a full text as a ``lang, score`` struct.

        ``score`` is the top language's normalized likelihood, with n words weighted as sqrt(n)
        independent observations. Ties are broken by language sort order, so text in an unknown
        script gets the first language with a score of 0, since no features match. Null text and
        text without letters return ``und`` with a score of 0, as does any text if the model is
        empty.
        """

        @arrow_udf("lang STRING, score DOUBLE")
        def identify(texts: pa.Array) -> pa.Array:
            batch_bytes = min(2**20, 2**25 // max(len(self.languages), 1))
            batches = split_batches(
                [pa.record_batch({"text": texts})], max_bytes=batch_bytes
            )
            return pa.concat_arrays([self._predict(batch["text"]) for batch in batches])

        return identify(make_valid_utf8(text))
