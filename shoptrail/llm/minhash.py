"""MinHash signatures of word shingles, encoded as LSH band keys and an odd sketch.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every sample flips one bit.
Samples shared by two documents cancel in the XOR of their sketches, so its population count depends
only on the few samples in which similar documents differ. At high similarity, one bit per sample
therefore gives about the same accuracy as hundreds of full samples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, greatest, lit, log

from shoptrail.llm.batches import (
    WHITE_SPACE,
    sizes_to_offsets,
    combine_hashes,
    hash_strings,
    matrix_to_list_array,
    split_batches,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. With the defaults, a pair exactly at the threshold
    shares no band with probability 1.3e-7 and is rejected by the sketch filter with probability
    ``miss_chance``. A lower threshold requires more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 1024
    sketch_bits: int = 1024
    bands: int = 40
    band_samples: int = 5
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "The bands must fit into the samples, and a sketch into 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words, offsets = split_words(texts, WHITE_SPACE)
        words = hash_strings(words.dictionary)[words.indices.to_numpy()]
        shingles = window_hashes(words, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(offsets):
            if end - start >= self.shingle_words:
                hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                shingle_sets.append(
                    window_hashes(words[start:end], max(end - start, 1))
                )
        return shingle_sets

    def _sample(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using random permutations of 32-bit integers."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.samples, dtype="u4"
            )
            | 1
        )
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = sizes_to_offsets([len(hashes) for hashes in shingle_sets])
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_idx]
        minima = np.zeros((self.samples, len(shingle_sets)), np.uint32)
        minima[:, nonempty_idx] = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        return combine_hashes(
            [np.arange(self.samples, dtype=np.uint32), np.ascontiguousarray(minima.T)]
        )

    def _fold(self, signatures: np.ndarray) -> np.ndarray:
        bit_idx = (signatures % np.uint64(self.sketch_bits)).astype(np.int64)
        bit_idx += np.arange(len(signatures))[:, None] * self.sketch_bits
        flip_counts = np.bincount(
            bit_idx.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(signatures), -1)
        )

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        band_values = signatures[:, : self.bands * self.band_samples]
        return combine_hashes(np.split(band_values, self.band_samples, axis=1))

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle set's ``n_shingles, digest, sketch, buckets``."""

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(
                batches, max_bytes=2**20, row_bytes=self.samples
            ):
                shingle_sets = self.shingle_sets(batch["text"])
                signatures = self._sample(shingle_sets)
                yield (
                    batch.drop_columns("text")
                    .append_column(
                        "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                    )
                    .append_column(
                        "digest", pa.array(map(xxhash.xxh3_128_digest, shingle_sets))
                    )
                    .append_column(
                        "sketch", matrix_to_list_array(self._fold(signatures))
                    )
                    .append_column(
                        "buckets", matrix_to_list_array(self._band_keys(signatures))
                    )
                )

        sketch_schema = "n_shingles BIGINT, digest BINARY, sketch ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
        return texts.mapInArrow(
            sketch_batches, f"{texts.drop('text').schema.toDDL()}, {sketch_schema}"
        )

    def max_distance(self) -> int:
        """Return the maximum Hamming distance accepted by the sketch filter.

        A pair at the similarity threshold exceeds it with probability at most ``miss_chance``.
        Each sample differs with probability 1 - similarity, in which case it flips two bits.
        """
        set_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_fraction), 1) + np.roll(
                probs * set_fraction, -1
            )

        probs, threshold = 1.0 * (set_fraction == 0), self.percent / 100
        for _ in range(self.samples):
            probs = threshold * probs + (1 - threshold) * flip_bit(flip_bit(probs))
        return int(np.searchsorted(np.cumsum(probs), 1 - self.miss_chance))

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two sketches."""
        word_indices = range(self.sketch_bits // 64)
        return sum(bit_count(left[i].bitwiseXOR(right[i])) for i in word_indices)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two sketches, or return 0 if too low to estimate."""
        correlation = 1 - 2 * self.distance(left, right) / self.sketch_bits
        return greatest(
            1 + self.sketch_bits / (4 * self.samples) * log(correlation), lit(0.0)
        )
