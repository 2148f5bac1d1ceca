"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If the tokenizer never merges across word boundaries, each
worker encodes a distinct word once and assembles documents from the cached results. The token ids
are identical to those from encoding the full text.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoptrail.llm.batches import (
    to_binary_array,
    byte_membership_mask,
    flatten_text_bytes,
    split_batches,
)
from shoptrail.llm.tables import select_id_and_text

ID_TYPE = np.dtype("<u4")

# When a worker's word cache exceeds this size, the newer half (mostly rarer words) is evicted.
_MEMO_BYTES = 48 * 2**20

# The code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABETS = range(0x41, 0x500)

# Tokenizer pipeline steps that are known to process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether splitting text at :func:`_word_bounds` is guaranteed to preserve token ids."""
    first, *rest = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
        )
        and (first == _WORDWISE_SPLIT or first.get("use_regex", False))
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in (first, *rest))
        and not any(
            token["single_word"]
            or token["rstrip"]
            or set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries, including the boundaries between texts.

    Split before a space or newline that follows a visible character, and before a comma or period
    that follows a-z. In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or
    three bytes starting with E1 to E3, so never split after such a character.
    """
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & byte_membership_mask(
        data[1:], b" \n"
    ) | is_letter[:-1] & byte_membership_mask(data[1:], b",.")
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Encodes batches of texts, caching the token ids of each word."""

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._spelling = self._spell_letters() if by_word else {}
        self._memo = self._learn(pa.array([], pa.binary()))

    def _spell_letters(self) -> dict[int, str]:
        """Map the space character and common letters to their normalized, pre-tokenized forms."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]

        letters = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in _ALPHABETS
            if chr(code).isalpha()
        }
        char_map = {
            code: parts[0][1:-1] for code, parts in letters.items() if len(parts) == 1
        }
        return char_map | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words. Letter-only words need no splitting and are passed directly to the model."""
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        is_alphabetic = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            word = word.decode(errors="replace")
            if is_alphabetic(word):
                ids += [
                    token.id for token in tokenize_word(word.translate(self._spelling))
                ]
            else:
                ids += encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        return pa.record_batch({"word": words, "ids": id_lists})

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        The hash table is built on ``words`` because it is smaller than the cache.
        """
        if self._memo.nbytes > _MEMO_BYTES:
            self._memo = self._memo.slice(0, len(self._memo) // 2)
        matches = pc.index_in(self._memo["word"], words)
        rows = np.full(len(words), -1)
        rows[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(rows < 0)
        rows[cache_misses] = len(self._memo) + np.arange(len(cache_misses))
        self._memo = pa.concat_batches(
            [self._memo, self._learn(words.take(cache_misses))]
        )
        return self._memo["ids"].take(rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten_text_bytes(texts)
        word_offsets = (
            _word_bounds(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), offsets


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each full text into ``doc_id, n_tokens, ids``, appending only ``end_id``.

    ``ids`` is BINARY and holds little-endian unsigned 32-bit integers. Null or empty text yields
    just ``end_id``. Rows with a null ``doc_id`` are dropped and duplicate rows are preserved. The
    tokenizer file is read only on the driver and then broadcast; its size is independent of the
    corpus.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _supports_wordwise_encoding(json.loads(definition))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def get_encoder() -> _Encoder:
        """Return the encoder, stored in the broadcast value to reuse its word cache across tasks."""
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"], by_word)
        return worker_state["encoder"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=2**22):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)],
                ["doc_id", "n_tokens", "ids"],
            )

    return select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    )
