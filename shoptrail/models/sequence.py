"""Batch inference with the self-attention recommender.

A catalogue within the size limit is broadcast, so sessions are encoded and ranked in a single map
step with no shuffle. A larger catalogue stays distributed: embeddings are joined to the sessions,
and ranking runs in tiles. Both paths produce the same results.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from shoptrail.execution import (
    BROADCAST_BYTES,
    materialize,
    register_pickle_by_value,
    get_parallelism,
)
from shoptrail.functions.lists import collect_in_order, or_empty
from shoptrail.models.arrays import (
    Batches,
    list_column,
    lookup_sorted_ids,
    matrix,
    flatten_list_column,
    left_pad_ranges,
    expand_ranges,
    vector_column,
)
from shoptrail.models.encoder import Encoder, Weights
from shoptrail.models.resident import CachedCatalogue
from shoptrail.models.search import (
    TILE_ITEMS,
    Exclusions,
    Tiling,
    best_items,
    prefix_ranges,
    search_shards,
)
from shoptrail.operators.ordering import top_k
from shoptrail.sources.parquet import read_table, table_path

MAX_LENGTH = 50

_SEQUENCE_BATCH_SIZE = 64
_PREFIX_BATCH_SIZE = 10_000

register_pickle_by_value(__name__)


def _known_entries(histories: DataFrame, items: DataFrame) -> DataFrame:
    """Explode ``aids`` with each position as ``seq``, keeping only entries found in ``items``."""
    entries = histories.select("*", posexplode_outer("aids").alias("seq", "aid")).drop(
        "aids"
    )
    return entries.join(items, "aid")


def _latest_entries(entries: DataFrame, n: int) -> DataFrame:
    return top_k(entries, ["session"], [desc("seq")], n).drop("rank")


def with_full_length(histories: DataFrame) -> DataFrame:
    """Add a single-element ``lengths`` array containing each history's full length."""
    return histories.withColumn("lengths", array(size("aids")))


def prepare_sequences(
    histories: DataFrame, items: DataFrame, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Build model inputs: the last ``max_length`` known IDs plus 1, left-padded, and their mask."""
    context = or_empty("context")
    padding = array_repeat(lit(0), max_length - size(context))
    entries = _latest_entries(
        _known_entries(histories, items.select("aid")), max_length
    )
    contexts = entries.groupBy("session").agg(
        collect_in_order("aid", "seq").alias("context")
    )
    return (
        histories.select("session")
        .join(contexts, "session", "left")
        .select(
            "session",
            concat(padding, transform(context, lambda aid: aid + 1)).alias(
                "item_indices"
            ),
            concat(padding, array_repeat(lit(1), size(context))).alias("mask"),
        )
    )


@dataclass(frozen=True)
class _InMemoryModel:
    """Task-local model: encoder weights, plus input and output embeddings aligned with ``aids``."""

    weights: Weights
    aids: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray

    def encode(
        self, item_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return _encode_ranges(
            self.weights, self.outputs.shape[1], self.inputs, item_idx, starts, ends
        )

    def rank(
        self, item_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: int
    ) -> pa.Array:
        non_empty = np.flatnonzero(ends > starts)
        seen = Exclusions(item_idx, starts[non_empty], ends[non_empty])
        vectors = self.encode(item_idx, seen.starts, seen.ends)
        query_idx, items, _ = best_items(vectors, self.outputs, seen, k)
        return list_column(
            self.aids[items], np.bincount(non_empty[query_idx], minlength=len(starts))
        )


def _encode_ranges(
    weights: Weights,
    output_width: int,
    embeddings: np.ndarray,
    item_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Encode each non-empty range of item indices, batching by length to minimize padding."""
    encoder = Encoder(weights)
    vectors = np.ones((len(starts), output_width))
    by_length = np.argsort(ends - starts, kind="stable")
    for batch_start in range(0, len(by_length), _SEQUENCE_BATCH_SIZE):
        batch = by_length[batch_start : batch_start + _SEQUENCE_BATCH_SIZE]
        items, mask = left_pad_ranges(
            item_idx, starts[batch], ends[batch], encoder.max_length
        )
        encoded = encoder.forward(embeddings[items], mask, last_only=True)
        vectors[batch, : encoder.width] = encoded
    return vectors


def _encode_ids(shared: Broadcast, batches: Batches) -> Batches:
    model = _InMemoryModel(*shared.value)
    for batch in batches:
        aids, offsets = flatten_list_column(batch["aids"])
        item_idx, known_offsets = lookup_sorted_ids(model.aids, aids)
        starts = known_offsets[offsets[:-1]]
        ends = known_offsets[offsets[1:]]
        non_empty = ends > starts
        vectors = vector_column(
            model.encode(item_idx, starts[non_empty], ends[non_empty])
        )
        yield batch.drop_columns("aids").filter(non_empty).append_column(
            "vector", vectors
        )


def _encode_contexts(weights: Weights, output_width: int, batches: Batches) -> Batches:
    for batch in batches:
        embeddings = matrix(batch["embeddings"], weights["position"].shape[1])
        history_idx, starts, ends = prefix_ranges(
            *flatten_list_column(batch["places"]), batch["lengths"]
        )
        non_empty = ends > starts
        item_idx = np.arange(len(embeddings))
        vectors = _encode_ranges(
            weights,
            output_width,
            embeddings,
            item_idx,
            starts[non_empty],
            ends[non_empty],
        )
        prefix_counts = np.bincount(history_idx[non_empty], minlength=len(batch))
        yield pa.record_batch(
            {
                "session": batch["session"],
                "lengths": list_column(
                    flatten_list_column(batch["lengths"])[0][non_empty], prefix_counts
                ),
                "vector": list_column(vectors.ravel(), prefix_counts * output_width),
            }
        )


def _rank_prefixes(shared: Broadcast, k: int, batches: Batches) -> Batches:
    model = _InMemoryModel(*shared.value)
    for batch in batches:
        aids, offsets = flatten_list_column(batch["aids"])
        item_idx, known_offsets = lookup_sorted_ids(model.aids, aids)
        lengths, length_offsets = flatten_list_column(batch["lengths"])
        history_idx = expand_ranges(length_offsets[:-1], length_offsets[1:])[0]
        starts = known_offsets[offsets[history_idx]]
        ends = known_offsets[offsets[history_idx] + lengths]
        for chunk_start in range(0, len(history_idx), _PREFIX_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _PREFIX_BATCH_SIZE)
            yield (
                batch.drop_columns(["aids", "lengths"])
                .take(history_idx[chunk])
                .append_column("length", pa.array(lengths[chunk]))
                .append_column(
                    "ranked", model.rank(item_idx, starts[chunk], ends[chunk], k)
                )
            )


def _schema_without(df: DataFrame, *columns: str) -> StructType:
    return StructType([field for field in df.schema if field.name not in columns])


@dataclass(frozen=True)
class SequenceModel:
    """Encoder weights and an item table with columns ``aid, embedding``.

    Input and output embeddings are tied unless the table has an ``output_embedding``. If that has
    one more dimension than the encoder, its last value is the item bias, and a constant 1 is
    appended to session vectors so the dot product includes it.
    """

    items: DataFrame
    weights: Weights
    broadcast_bytes: int = BROADCAST_BYTES
    tile_items: int = TILE_ITEMS
    resident: CachedCatalogue | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, **limits: int
    ) -> "SequenceModel":
        """Load a model from the ``item_vectors`` and ``encoder_weights`` tables in ``model_dir``.

        Encoder weights are collected to the driver, as their size depends only on the architecture.
        """
        weights = {
            row.tensor: np.array(row.weights).reshape(row.n_rows, row.n_cols)
            for row in read_table(spark, model_dir, "encoder_weights").collect()
        }
        return cls(
            spark.read.parquet(table_path(model_dir, "item_vectors")), weights, **limits
        )

    def detached(self) -> "SequenceModel":
        """Return a copy with a snapshot of the items, so a stream can run through retraining.

        A catalogue too large to broadcast is partitioned once and reused across searches.
        """
        items = materialize(self.items, "item-vectors")
        return replace(self, items=items, resident=CachedCatalogue(items))

    @property
    def max_length(self) -> int:
        """The context length: the maximum number of recent known items passed to the encoder."""
        return self.weights["position"].shape[0]

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self.weights["position"].shape[1]

    @property
    def outputs(self) -> DataFrame:
        """The output embeddings used to score items, as ``aid, embedding``."""
        return self.items.select("aid", col(self._output_column).alias("embedding"))

    @property
    def n_items(self) -> int:
        """The number of items in the catalogue."""
        return self._output_shape[0]

    @property
    def output_width(self) -> int:
        """The session vector dimension."""
        return self._output_shape[1] or self.width

    @property
    def _output_column(self) -> str:
        return (
            "output_embedding"
            if "output_embedding" in self.items.columns
            else "embedding"
        )

    @cached_property
    def _output_shape(self) -> tuple[int, int | None]:
        return tuple(self.outputs.agg(count("*"), F.max(size("embedding"))).first())

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        widths = {"embedding": self.width, self._output_column: self.output_width}
        if self.n_items * (sum(widths.values()) + 1) * 8 > self.broadcast_bytes:
            return None
        items = self.items.select("aid", *widths).toArrow().sort_by("aid")
        vectors = {name: matrix(items[name], width) for name, width in widths.items()}
        inputs = vectors["embedding"]
        outputs = vectors[self._output_column]
        # Plain data only: unlike task closures, broadcasts can't pickle our classes by value.
        payload = self.weights, items["aid"].to_numpy(), inputs, outputs
        return self.items.sparkSession.sparkContext.broadcast(payload)

    def encode(self, histories: DataFrame) -> DataFrame:
        """Replace ``aids`` with the history's ``vector``; drop histories with no known item."""
        vector_field = ("vector", ArrayType(DoubleType()))
        if self._broadcast is not None:
            encode_fn = partial(_encode_ids, self._broadcast)
            return histories.mapInArrow(
                encode_fn, _schema_without(histories, "aids").add(*vector_field)
            )
        encoded = self._encode_prefixes(with_full_length(histories))
        return histories.drop("aids").join(encoded.drop("lengths"), "session")

    def embeddings_in(self, histories: DataFrame) -> DataFrame:
        """Return ``aid, embedding`` for the catalogue items referenced in ``aids``."""
        catalogue = (
            self.resident.by_aid
            if self.resident
            else self.items.select("aid", "embedding")
        )
        distinct_aids = histories.select(explode("aids").alias("aid")).distinct()
        return catalogue.join(distinct_aids, "aid", "left_semi")

    def _encode_prefixes(self, histories: DataFrame) -> DataFrame:
        """Encode each prefix that contains a known item, returning ``session, lengths, vector``.

        Each entry's embedding is joined once, starting from the shortest prefix's context window.
        """
        with_min_length = histories.select(
            "session", "aids", array_min("lengths").alias("shortest")
        )
        items = materialize(self.embeddings_in(histories), "used-items")
        entries = _known_entries(with_min_length, items.select("aid"))
        in_shortest_prefix = col("seq") < col("shortest")
        context_entries = _latest_entries(
            entries.filter(in_shortest_prefix), self.max_length
        ).union(entries.filter(~in_shortest_prefix))
        contexts = (
            context_entries.join(items, "aid")
            .repartition(get_parallelism(histories.sparkSession), "session")
            .groupBy("session")
            .agg(collect_in_order(struct("seq", "embedding"), "seq").alias("context"))
            .join(histories.select("session", "lengths"), "session")
            .selectExpr(
                "session",
                "lengths",
                "context.seq AS places",
                "context.embedding AS embeddings",
            )
        )
        return contexts.mapInArrow(
            partial(_encode_contexts, self.weights, self.output_width),
            "session BIGINT, lengths ARRAY<INT>, vector ARRAY<DOUBLE>",
        )

    def search(self, encoded: DataFrame, n_vectors: int, k: int) -> DataFrame:
        """Run a tiled top ``k`` catalogue search for rows of ``session, seen, lengths, vector``."""
        parallelism = get_parallelism(encoded.sparkSession)
        tiling = Tiling.fitting(n_vectors, self.n_items, self.tile_items, parallelism)
        queries, items = (
            df.withColumn("shard", lit(0)) for df in (encoded, self.outputs)
        )
        if self.resident:
            tiling = self.resident.tiling(items, tiling, parallelism)
        return search_shards(queries, items, tiling, k, self.output_width)

    def rank(self, histories: DataFrame, k: int) -> DataFrame:
        """Replace ``aids`` with ``ranked``: the top ``k`` catalogue items not in the history.

        A history with no known items gets an empty list.
        """
        return self.rank_prefixes(with_full_length(histories), k).drop("length")

    def rank_prefixes(self, histories: DataFrame, k: int) -> DataFrame:
        """Like :meth:`rank` for prefixes of ``aids``: one row per ``length`` in ``lengths``."""
        if self._broadcast is not None:
            schema = _schema_without(histories, "aids", "lengths").add(
                "length", IntegerType()
            )
            rank_fn = partial(_rank_prefixes, self._broadcast, k)
            return histories.mapInArrow(
                rank_fn, schema.add("ranked", ArrayType(LongType()))
            )

        histories = histories.withColumn("history", monotonically_increasing_id())
        histories = materialize(histories, "histories")
        n_vectors = histories.agg(F.sum(size("lengths"))).first()[0] or 0
        keyed_histories = histories.selectExpr("history AS session", "aids", "lengths")
        queries = self._encode_prefixes(keyed_histories).join(
            keyed_histories.selectExpr("session", "aids AS seen"), "session"
        )
        rankings = (
            self.search(queries, n_vectors, k)
            .groupBy(col("session").alias("history"), "length")
            .agg(collect_in_order("aid", "rank").alias("ranked"))
        )
        prefixes = histories.drop("aids").withColumn("length", explode("lengths"))
        ranked_prefixes = prefixes.drop("lengths").join(
            rankings, ["history", "length"], "left"
        )
        passthrough_cols = _schema_without(
            histories, "aids", "lengths", "history"
        ).names
        return ranked_prefixes.select(
            *passthrough_cols, "length", or_empty("ranked").alias("ranked")
        )
