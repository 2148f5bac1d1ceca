"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The algorithm
uses only the length histogram, not individual documents, to compute how many sequences each pattern
of lengths needs. The n-th piece of a given length is then assigned to the n-th slot of that length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from shoptrail.execution import materialize
from shoptrail.llm.tables import LOOKUP_BYTES, with_exclusive_prefix_sum
from shoptrail.llm.tokens import ID_TYPE

_ID_BYTES = ID_TYPE.itemsize


class Slots(NamedTuple):
    """Slots for ``copies`` equal-length pieces in each of ``sequences`` consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Iterator[Slots]:
    """Allocate slots for all pieces from a histogram of their lengths.

    Pieces are ranked globally, longest first. Each length is assigned to the pattern with the most
    free space, which is split in two if too few pieces remain. When no pattern has space, new
    sequences take as many pieces of that length as fit, so a very common length is packed with
    itself. Each length adds at most two patterns, so the cost scales with ``capacity`` rather than
    the number of pieces.
    """
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    patterns: list[tuple[int, int, int]] = []
    rank = next_sequence = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                used, first_sequence, count = heapq.heappop(patterns)
                copies, sequences = 1, min(count, remaining)
                if sequences < count:
                    heapq.heappush(
                        patterns, (used, first_sequence + sequences, count - sequences)
                    )
            else:
                copies = min(capacity // length, remaining)
                used = 0
                first_sequence = next_sequence
                sequences = remaining // copies
                next_sequence += sequences
            yield Slots(length, rank, first_sequence, sequences, copies, used)
            heapq.heappush(
                patterns, (used + copies * length, first_sequence, sequences)
            )
            rank = rank + copies * sequences
            remaining = remaining - copies * sequences


def chunk_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens, followed by any remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``. Documents that fit in one sequence are never
    split. Documents with null or empty ``ids`` produce no rows.
    """
    documents = tokens.select(
        "doc_id", "ids", expr(f"length(ids) div {_ID_BYTES}").alias("doc_tokens")
    )
    starts = sequence(lit(0).cast("long"), col("doc_tokens") - 1, lit(capacity))
    pieces = documents.filter(col("doc_tokens") > 0).withColumn(
        "start", explode(starts)
    )
    first_byte = (col("start") * _ID_BYTES + 1).cast("int")
    return pieces.select(
        "doc_id",
        "start",
        least(col("doc_tokens") - col("start"), lit(capacity)).alias("length"),
        "doc_tokens",
        substring("ids", first_byte, lit(capacity * _ID_BYTES)).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``doc_id, start, length`` row a ``sequence_id`` and an ``offset`` within it.

    Sequence ids are contiguous from 0. Pieces of equal length are ranked by ``doc_id, start``, and
    duplicate rows each get their own slot. Rows with a null or zero length are dropped. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all other columns are preserved.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset").filter(col("length") > 0)
    pieces = materialize(pieces, "pieces")
    histogram = pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    plan = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_packs(dict(histogram), capacity)],
        pa.schema(dict.fromkeys(Slots._fields, pa.int64())),
    )
    slots = spark.createDataFrame(plan)
    if plan.nbytes <= LOOKUP_BYTES:
        slots = broadcast(slots)

    keyed = pieces.select(struct("*").alias("piece"), "length", "doc_id", "start")
    ranked = with_exclusive_prefix_sum(
        keyed, [desc("length"), "doc_id", "start"], 1, "rank"
    )
    joined = ranked.join(slots, "length").withColumn("slot", expr("rank - first_rank"))
    return joined.filter("slot >= 0 AND slot < sequences * copies").select(
        "piece.*",
        expr("first_sequence + slot div copies").alias("sequence_id"),
        expr("offset + slot % copies * length").alias("offset"),
    )


def build_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build ``sequence_id, n_tokens, piece_lengths, ids`` from packed pieces that include ``ids``.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    ``piece_lengths`` lets a trainer mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )
