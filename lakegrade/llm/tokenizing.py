"""Tokenize text using a `tokenizers` vocabulary file and a per-worker word cache.

About 90% of words are repeats, so texts are split at boundaries the tokenizer would use anyway and each segment is
looked up in a fixed-size hash table. Only cache misses are tokenized. The ids are identical to the tokenizer's own.
"""

from __future__ import annotations

import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakegrade.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from lakegrade.llm.texts import SPACE, sliding_byte_view, to_utf8_buffer
from lakegrade.llm.workers import release_memory, broadcast_model

ID_TYPE = np.dtype("<u4")
END_ID = 1

# Pre-tokenizer regex for vocabularies with end-of-word markers. Like the byte-level regex, it ends a token at
# whitespace and after the last letter of a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace.
_UNICODE_SPACE_BYTES = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])
_VISIBLE_BYTES = bytes(range(SPACE + 1, 256))
_PUNCTUATION = '!"#$%&()*,.:;?'

_KEY_BYTES = 24
_SLOT_BITS = 21
_POOL_IDS = 2**24
# Row n pads a key after its first n bytes with 0xFF, which never occurs in valid UTF-8.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int = END_ID
) -> Broadcast[Encoder]:
    """Broadcast an encoder, so executors don't need the vocabulary file and workers keep their cache across tasks."""
    with open(path, encoding="utf-8") as file:
        return broadcast_model(spark, Encoder(file.read(), end_id))


class Encoder:
    """Encodes texts without truncation or added special tokens, and appends `end_id` to each."""

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        self._definition = definition
        self._end_id = end_id
        self._by_word = _splits_at_words(json.loads(definition))
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets of each text."""
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._forget()
            release_memory()
        ids, offsets = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a key (three uint64s) and a pool span packed as `offset << 32 | count`."""
        self._slots = np.zeros((2**_SLOT_BITS, 4), np.uint64)
        self._pool, self._used = (
            np.empty(
                _POOL_IDS, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
            ),
            1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode words, delimited by a digit token that none contains, at half the cost of one call per word."""
        lines = [
            "0".join(words[start : start + 512]) + "0"
            for start in range(0, len(words), 512)
        ]
        ids, _ = self._encode_each(["0", *lines])
        delimiter_idx = np.flatnonzero(ids == ids[0])
        if len(delimiter_idx) != len(words) + 1:
            return self._encode_each(words)
        return np.delete(ids, delimiter_idx), delimiter_idx - np.arange(
            len(delimiter_idx)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > 0.9 * _POOL_IDS:
            self._forget()
        raw, text_offsets = to_utf8_buffer(texts)
        data = np.frombuffer(raw + bytes(_KEY_BYTES), np.uint8)
        split_points = _find_safe_split_points(raw, text_offsets)
        sizes = np.diff(split_points)
        keys = (
            sliding_byte_view(data, f"V{_KEY_BYTES}")[split_points[:-1]]
            .view(np.uint64)
            .reshape(-1, 3)
        )
        keys |= _KEY_PADDING.take(sizes, axis=0, mode="clip")
        slots = (
            mix64(
                (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 0]
            )
            >> np.uint64(64 - _SLOT_BITS)
        ).view(int)
        spans = self._look_up(keys, slots)
        reprobe_idx = np.flatnonzero(spans == 0)
        spans[reprobe_idx] = self._look_up(keys[reprobe_idx], slots[reprobe_idx] ^ 1)

        misses = np.flatnonzero((spans == 0) | (sizes > _KEY_BYTES))
        segments = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(split_points), pa.py_buffer(raw)
        )
        distinct = segments.take(misses).dictionary_encode()
        spans[misses] = self._add_to_pool(distinct.dictionary)[
            distinct.indices.to_numpy()
        ]
        misses = misses[sizes[misses] <= _KEY_BYTES]
        is_occupied = self._slots[slots[misses], 3] > 0
        self._slots[slots[misses] ^ is_occupied] = np.column_stack(
            [keys[misses], spans[misses].view(np.uint64)]
        )

        counts = spans & 0xFFFFFFFF
        ids = self._pool.take(concat_ranges(spans >> 32, counts)).astype(ID_TYPE)
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(split_points, text_offsets)],
        )

    def _look_up(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        entries = self._slots.take(slots, axis=0)
        is_hit = (
            (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        return (entries[:, 3] * is_hit).view(np.int64)

    def _add_to_pool(self, segments: pa.Array) -> np.ndarray:
        spans = np.empty(len(segments), np.int64)
        is_word = pc.match_substring_regex(segments, r"^[ \n]*[\pL\pP\pS]+$").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_each),
        ):
            ids, offsets = encode(segments.filter(mask).to_pylist())
            start, self._used = self._used, self._used + len(ids)
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, self._used)
            self._pool[start : self._used] = ids
            spans[mask] = (start + offsets[:-1]) << 32 | np.diff(offsets)
        return spans


def _find_safe_split_points(raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets between texts, at the start of whitespace runs, and between a letter and punctuation."""

    def byte_mask(byte_values: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(byte_values)] = True
        return np.frombuffer((b"  " + raw + b"\0").translate(table.tobytes()), bool)

    word_ends = (
        byte_mask(_VISIBLE_BYTES)[1:-1]
        & ~byte_mask(_UNICODE_SPACE_BYTES)[:-2]
        & byte_mask(b" \n")[2:]
    )
    is_split = (
        word_ends
        | byte_mask(string.ascii_letters.encode())[1:-1]
        & byte_mask(_PUNCTUATION.encode())[2:]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _splits_at_words(definition: dict) -> bool:
    """Return whether every tokenizer step before the model is known never to merge text across a safe split point."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers = get_steps("normalizer", "normalizers")
    splitters = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in normalizers
        )
        and all(
            step == word_split
            or step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            for step in splitters
        )
        and any(
            step == word_split or step.get("use_regex", True) for step in splitters[:1]
        )
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            or token["rstrip"]
            or token["single_word"]
            for token in definition.get("added_tokens", [])
        )
    )
