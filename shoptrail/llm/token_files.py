"""Token files: token ids mapped to their frequency rank and encoded with Stream VByte.

Stream VByte (Lemire, Kurz and Rupp, 2018) stores each integer in one to four bytes, with lengths
stored separately, four per control byte. Ranking by frequency lets most tokens fit in one byte.

A folder contains the Parquet table ``ranks`` (``rank, id, count``) and the ``tokens-<n>.svb``
files. Documents are sorted by ascending ``doc_id`` across files. All integers are little-endian::

    file      header, document ...
    header    "SVB1", int64 token count of all earlier files, int64 token count, line feed
    document  int64 doc_id, uint32 token count, control bytes, data bytes, line feed
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, length, lit

from shoptrail.execution import run_concurrently
from shoptrail.llm.batches import flatten_text_bytes, rows_to_batches, split_batches
from shoptrail.llm.files import read_files, write_records
from shoptrail.llm.tables import materialize_and_sum, with_exclusive_prefix_sum
from shoptrail.llm.tokens import ID_TYPE

_MAGIC = b"SVB1"
_FILE_HEADER = "<4sqqc"
_DOCUMENT_HEADER = "<qI"
_RANKS_SCHEMA = "rank BIGINT, id BIGINT, count BIGINT"
_RECORDS_SCHEMA = "file BIGINT, position BIGINT, record BINARY"

# The file list is serialized into task closures, so cap the file count and grow the files instead.
_MAX_FILES = 2**18

# Lookup tables by control byte: the four integer lengths, their bit masks, and a 16-byte usage mask.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(ID_TYPE)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as Stream VByte: control bytes followed by data bytes."""
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        codes[: len(numbers)] += numbers >= limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _USED_BYTES.take(control, axis=0).ravel()[: 4 * len(numbers)]
    return (
        control.tobytes()
        + numbers.astype(ID_TYPE).view(np.uint8).compress(byte_mask).tobytes()
    )


def decode_numbers(buffer: bytes, start: int, count: int) -> tuple[np.ndarray, int]:
    """Decode ``count`` integers at offset ``start`` and return them with the end offset."""
    control = np.frombuffer(buffer, np.uint8, -(-count // 4), start)
    lengths = _LENGTHS.take(control, axis=0).ravel()[:count]
    start = start + len(control)
    size = int(lengths.sum())
    data = bytes(buffer[start : start + size]) + bytes(3)
    if len(data) < size + 3:
        raise ValueError("The data bytes are cut off")
    uint32_windows = np.ndarray(size, ID_TYPE, data, strides=1)
    masks = _MASKS.take(control, axis=0).ravel()[:count]
    return uint32_windows.take(lengths.cumsum() - lengths) & masks, start + size


def _rank_ids(tokens: DataFrame) -> pa.Table:
    """Rank observed ids by descending count, then by id. Vocabulary size bounds the result."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", 2**23):
            counts = np.bincount(flatten_text_bytes(batch["ids"])[0].view(ID_TYPE))
            ids = np.flatnonzero(counts)
            yield pa.record_batch({"id": ids, "count": counts[ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_ids, "id BIGINT, count BIGINT"
    )
    counts = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = counts.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _plan_files(tokens: DataFrame, tokens_per_file: int) -> pa.Table:
    """Return one row per file, in order, with its first ``doc_id``, token offset and token count."""
    sizes = tokens.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    doc_offsets = with_exclusive_prefix_sum(sizes, ["doc_id"], col("n_tokens"), "start")
    files = doc_offsets.groupBy(expr(f"start div {tokens_per_file}")).agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("n_tokens").alias("size"),
    )
    return files.toArrow().sort_by("doc_id")


def write_token_files(
    tokens: DataFrame, folder: str, tokens_per_file: int = 2**23
) -> None:
    """Write ``doc_id, ids`` rows from :func:`~shoptrail.llm.tokens.tokenize` to a new folder.

    Each file contains whole documents totalling about ``tokens_per_file`` tokens, or more if needed
    to stay within 262,144 files. Null ``ids`` are written as empty documents, rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are written consecutively. Empty input
    produces an empty ``ranks`` table and no token files.
    """
    spark = tokens.sparkSession
    ids = coalesce("ids", lit(b""))
    tokens = tokens.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        (length(ids) / 4).cast("long").alias("n_tokens"),
        ids.alias("ids"),
    )
    tokens, total_tokens = materialize_and_sum(tokens, "tokens", col("n_tokens"))
    tokens_per_file = max(tokens_per_file, total_tokens // _MAX_FILES + 1)
    ranks, files = run_concurrently(
        spark, lambda: _rank_ids(tokens), lambda: _plan_files(tokens, tokens_per_file)
    )
    id_to_rank = np.zeros(ranks["id"].to_numpy().max(initial=0) + 1, ID_TYPE)
    id_to_rank[ranks["id"].to_numpy()] = ranks["rank"].to_numpy()
    first_doc_ids = files["doc_id"].to_numpy()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            data, offsets = flatten_text_bytes(batch["ids"])
            doc_ids = batch["doc_id"].to_numpy()
            documents = np.split(
                id_to_rank.take(data.view(ID_TYPE)), offsets[1:-1] // 4
            )
            records = [
                struct.pack(_DOCUMENT_HEADER, doc_id, len(token_ranks))
                + encode_numbers(token_ranks)
                + b"\n"
                for doc_id, token_ranks in zip(doc_ids, documents)
            ]
            file_indices = np.searchsorted(first_doc_ids, doc_ids, side="right") - 1
            yield pa.record_batch(
                {"file": file_indices, "position": doc_ids, "record": records}
            )

    headers = [
        struct.pack(_FILE_HEADER, _MAGIC, file["start"], file["size"], b"\n")
        for file in files.to_pylist()
    ]
    header_records = {
        "file": np.arange(len(files)),
        "position": pa.nulls(len(files), pa.int64()),
        "record": pa.array(headers, pa.binary()),
    }
    records = tokens.mapInArrow(encode_batches, _RECORDS_SCHEMA)
    records = records.union(spark.createDataFrame(pa.table(header_records)))
    records = records.repartitionById(max(len(files), 1), col("file").cast("int"))
    with_file_names = records.withColumn(
        "file", format_string("tokens-%08d.svb", "file")
    )
    write_records(with_file_names, folder, last_byte="\n")
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")


def _parse_token_file(
    name: str, content: pa.Buffer, rank_to_id: np.ndarray
) -> Iterator[tuple]:
    try:
        magic, start, size, _ = struct.unpack_from(_FILE_HEADER, content)
        position, end = struct.calcsize(_FILE_HEADER), start + size
        while magic == _MAGIC and position < len(content):
            doc_id, count = struct.unpack_from(_DOCUMENT_HEADER, content, position)
            ranks, position = decode_numbers(
                content, position + struct.calcsize(_DOCUMENT_HEADER), count
            )
            yield doc_id, start, count, rank_to_id.take(ranks).tobytes()
            start, position = start + count, position + 1
        if magic != _MAGIC or start != end:
            raise ValueError("The header does not fit the content")
    except (ValueError, IndexError, struct.error) as error:
        raise ValueError(f"{name} is not a whole token file") from error


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id, start, n_tokens, ids``; ``start`` is the global token offset.

    A truncated or invalid token file fails the job.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["id"].to_numpy().astype(ID_TYPE)
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                yield from rows_to_batches(
                    _parse_token_file(name, content.as_buffer(), rank_to_id), schema
                )

    files = read_files(spark, folder, "tokens-*.svb")
    return files.mapInArrow(
        decode_batches, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
