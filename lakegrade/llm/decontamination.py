"""Benchmark decontamination: detect documents that contain a benchmark item, verbatim or paraphrased.

Document passages and item chunks are compared by cosine similarity in a latent semantic space. The context around each
candidate match is then verified against the full item, using the longest common subsequence (LCS), which tolerates word
substitutions, insertions and deletions, and the presence of the item's answer. No text is shuffled.

Null or empty documents and items never match, and long texts are not truncated. Duplicate items are deduplicated;
duplicate documents and documents with a null id are reported once per row. If an item occurs several times in a
document, the highest overlap is reported. Other columns are not read. If either table is empty, the result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from lakegrade.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from lakegrade.llm.latent_space import (
    PASSAGE_WORDS,
    NUM_TERM_BUCKETS,
    Passages,
    fit_latent_space,
    hash_normalized_words,
)
from lakegrade.llm.selection import exclude_doc_ids
from lakegrade.llm.texts import select_id_and_text, map_texts, null_to_empty
from lakegrade.llm.workers import broadcast_model
from lakegrade.operators.frames import union_all
from lakegrade.workspace import checkpoint_dataframe

BLOCK_BYTES = 2**19

_LEAK_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, answer_found boolean"
)
# Any span of this length in a document falls almost entirely within a single passage.
_ITEM_CHUNK_WORDS = 24
_SUFFIX_WORDS = 4
_SCORES_PER_BATCH = 2**19
_LIMB_WORDS = 64
_LIMBS_PER_BATCH = 2**12
_POOLED_WORDS = 128
_MASKS = 2**21
_MAX_SLOTS = 2**12


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    A passage is a candidate if its cosine similarity to an item chunk is at least `min_cosine` in `rank` dimensions.
    Overlap is the fraction of the item's words that appear in order within a window of `stretch` times its length. It
    must reach `min_overlap`, or `min_overlap_with_answer` if the answer is nearby, and cover `min_common_words` or the
    whole item. An exact match of `quote_words` consecutive words is a leak regardless of item length. Items shorter
    than `min_item_words` are skipped because they would match by chance.
    """

    rank: int = 128
    min_cosine: float = 0.3
    stretch: float = 1.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_common_words: int = 8
    quote_words: int = 20
    min_item_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ids, `cosine`, `overlap` and `answer_found` for each document and item (`item_id`, `text`) it contains.

    `answer` names the benchmark's answer column. If an item has no answer, its last words are used instead. To bound
    the broadcast size, the benchmark is split into blocks of about `block_bytes`, each matched against all documents.
    """
    answer_col = null_to_empty(answer or lit(None)).alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), null_to_empty("text").alias("text"), answer_col
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 8)).first()[0]
        or 1
    )
    texts = select_id_and_text(docs)
    n_blocks = ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block = (
            items.filter(pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id)
            .toArrow()
            .sort_by("text")
        )
        index = broadcast_model(docs.sparkSession, _ItemIndex(block, texts, rule))
        return map_texts(texts, lambda batch: index.value.leaks_in(batch), _LEAK_SCHEMA)

    return union_all(map(search_block, range(n_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows whose text contains no benchmark item, unchanged. Ids may be null or duplicated."""
    keyed = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"),
        "text",
        struct("*").alias("original"),
    )
    leaks = checkpoint_dataframe(
        find_leaks(keyed, benchmark, rule).select("doc_id").distinct()
    )
    return exclude_doc_ids(keyed.drop("text"), leaks).select("original.*")


def lcs_length(masks: list[int], length: int) -> int:
    """Compute the length of the longest common subsequence with a bit-parallel algorithm (Hyyrö, 2004).

    `masks` has one bitmask per word of the first text, marking its positions in the second text of `length` words.
    """
    row = all_ones = (1 << length) - 1
    for mask in masks:
        matched = row & mask
        row = (row + matched | row - matched) & all_ones
    return length - row.bit_count()


class _LcsUpperBounds:
    """Vectorised upper bounds on the LCS length for many (item, text span) pairs.

    This is `lcs_length` on arrays, with each item split into limbs that fit a machine word and with words hashed into
    slots. Summing over limbs and hash collisions can only overestimate the LCS, and skipping words that appear in no
    item does not affect it.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray) -> None:
        self.counts = -(-sizes // _LIMB_WORDS)
        self.firsts = lengths_to_offsets(self.counts)
        self.slots = int(
            np.clip(_MASKS // max(self.firsts[-1], 1), _LIMB_WORDS, _MAX_SLOTS)
        )
        limb, bit = np.divmod(
            concat_ranges(self.firsts[:-1] * _LIMB_WORDS, sizes), _LIMB_WORDS
        )
        self.known = np.zeros(NUM_TERM_BUCKETS, bool)
        self.known[words % np.uint64(NUM_TERM_BUCKETS)] = True
        self.masks = np.zeros(self.firsts[-1] * self.slots, np.uint64)
        np.bitwise_or.at(
            self.masks,
            limb * self.slots + self._slot(words),
            np.uint64(1) << bit.astype(np.uint64),
        )

    def of(
        self, items: np.ndarray, words: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the LCS length of each item and its span `words[start:end]`."""
        known = self.known[words % np.uint64(NUM_TERM_BUCKETS)]
        known_offsets = lengths_to_offsets(known)
        start = known_offsets[start]
        end = known_offsets[end]
        slots = self._slot(words[known])
        counts = self.counts[items]
        upper_bounds = np.zeros(len(items), np.int64)
        # Process a few items at a time so that their masks stay in the CPU cache.
        order = np.argsort(items)
        for batch in (
            order[rows] for rows in chunk_slices(counts[order], _LIMBS_PER_BATCH)
        ):
            # Sort by descending span length so that the active spans always form a prefix.
            pairs = batch[np.argsort(start[batch] - end[batch])]
            parents = np.repeat(pairs, counts[pairs])
            offsets = (
                concat_ranges(self.firsts[items[pairs]], counts[pairs]) * self.slots
            )
            limb_starts, lengths, rows = (
                start[parents],
                end[parents] - start[parents],
                ~np.zeros(len(parents), np.uint64),
            )
            for step, n_active in enumerate(
                np.searchsorted(-lengths, -np.arange(lengths[0]))
            ):
                row = rows[:n_active]
                mask_indices = offsets[:n_active] + slots[step:].take(
                    limb_starts[:n_active], mode="wrap"
                )
                matched = row & self.masks.take(mask_indices, mode="wrap")
                np.bitwise_or(row + matched, row - matched, out=row)
            upper_bounds[pairs] = segment_sums(
                np.bitwise_count(~rows), lengths_to_offsets(counts[pairs]), np.int64
            )
        return upper_bounds

    def reaching(
        self,
        min_lcs: np.ndarray,
        items: np.ndarray,
        words: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the spans whose upper bound is at least their item's `min_lcs`.

        Nearby spans of the same item are first merged and checked together, which prunes nearly all of them.
        """
        group_keys = items * len(words) + start // _POOLED_WORDS
        order = np.argsort(group_keys)
        offsets = np.flatnonzero(run_start_mask(group_keys[order]))
        spans = np.minimum.reduceat(start[order], offsets), np.maximum.reduceat(
            end[order], offsets
        )
        group_items = items[order[offsets]]
        indices = order[
            np.repeat(
                self.of(group_items, words, *spans) >= min_lcs[group_items],
                np.diff(offsets, append=len(order)),
            )
        ]
        return indices[
            self.of(items[indices], words, start[indices], end[indices])
            >= min_lcs[items[indices]]
        ]

    def _slot(self, words: np.ndarray) -> np.ndarray:
        return (words % np.uint64(self.slots)).astype(np.int16)


class _ItemIndex:
    """Search index for a block of items, chunked and embedded in a latent space fitted on them and the corpus."""

    def __init__(self, items: pa.Table, texts: DataFrame, rule: LeakRule) -> None:
        words, offsets = hash_normalized_words(items["text"].combine_chunks())
        answers, answer_offsets = hash_normalized_words(
            items["answer"].combine_chunks()
        )
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.words = np.split(words, offsets[1:-1])
        self.answers = np.split(answers, answer_offsets[1:-1])

        self.sizes = sizes = np.diff(offsets)
        self.needed = np.maximum(
            np.minimum(rule.min_common_words, sizes),
            rule.min_overlap_with_answer * sizes,
        )
        self.ceilings = _LcsUpperBounds(words, sizes)
        chunk_counts = np.where(
            sizes >= rule.min_item_words, -(-sizes // _ITEM_CHUNK_WORDS), 0
        )
        item_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        start, end = (
            i * sizes[item_idx] // chunk_counts[item_idx]
            for i in (chunk_idx, chunk_idx + 1)
        )
        self.parts = Passages.cut(words, offsets, item_idx, start, end)
        self.space = (
            fit_latent_space(texts, self.parts, rule.rank) if len(item_idx) else None
        )
        if self.space:
            self.directions = np.ascontiguousarray(
                _normalize_rows(self.space.project(self.parts)).T
            )

    def leaks_in(self, batch: pa.RecordBatch) -> dict:
        words, offsets = hash_normalized_words(batch["text"])
        best: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for cosine, text_idx, item_idx, start, end in sorted(
            self._candidates(words, offsets), reverse=True
        ):
            key = (text_idx, item_idx)
            document = words[offsets[text_idx] : offsets[text_idx + 1]]
            has_full_overlap = best.get(key, (0,))[0] == 1
            if not has_full_overlap and (
                leak := self._check(document, item_idx, start, end)
            ):
                best[key] = max(best.get(key, ()), (*leak, cosine))
        ids = {
            "doc_id": batch["doc_id"].take(
                np.array([text_idx for text_idx, _ in best], np.int64)
            ),
            "item_id": [self.ids[item_idx] for _, item_idx in best],
        }
        metric_names = ("overlap", "answer_found", "cosine")
        return ids | {
            name: [metrics[i] for metrics in best.values()]
            for i, name in enumerate(metric_names)
        }

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[float, int, int, int, int]]:
        """Return (cosine, text index, item index, span start, span end) for passages similar to an item chunk.

        A candidate is pruned only if its LCS upper bound proves that it cannot pass `_check`.
        """
        if not self.space or not len(words):
            return []
        passages = Passages.sliding(words, offsets)
        cosines, passage_idx, chunk_idx = self._close(passages)
        text_idx = passages.text[passage_idx]
        passage_start = passages.start[passage_idx]
        item_idx = self.parts.text[chunk_idx]
        chunk_start = self.parts.start[chunk_idx]
        lookback, lookahead = (
            np.ceil(self.rule.stretch * n).astype(int)
            for n in (chunk_start, self.sizes[item_idx] - chunk_start)
        )
        start = np.maximum(passage_start - _ITEM_CHUNK_WORDS - lookback, 0)
        end = np.minimum(
            passage_start + PASSAGE_WORDS + lookahead, np.diff(offsets)[text_idx]
        )
        min_lcs = np.minimum(self.needed, self.rule.quote_words)
        selected = self.ceilings.reaching(
            min_lcs, item_idx, words, offsets[text_idx] + start, offsets[text_idx] + end
        )
        return list(
            zip(
                *(
                    array[selected].tolist()
                    for array in (cosines, text_idx, item_idx, start, end)
                )
            )
        )

    def _close(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cosine, passage index and chunk index of every pair with a similarity of at least `min_cosine`."""
        vectors = _normalize_rows(self.space.project(passages))
        n_chunks = len(self.parts.text)
        cosines = []
        indices = []
        batch_size = max(1, _SCORES_PER_BATCH // n_chunks)
        for start in range(0, len(vectors), batch_size):
            scores = vectors[start : start + batch_size] @ self.directions
            matches = np.flatnonzero(scores >= self.rule.min_cosine)
            cosines.append(np.minimum(scores.take(matches), 1))
            indices.append(start * n_chunks + matches)
        return np.concatenate(cosines), *np.divmod(np.concatenate(indices), n_chunks)

    def _check(
        self, document: np.ndarray, item_idx: int, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Return the overlap and whether the answer is nearby, or None if `document[start:end]` does not leak the item."""
        rule = self.rule
        item = self.words[item_idx]
        answer = self.answers[item_idx]
        min_common = self.needed[item_idx]
        context = document[start:end]
        min_lcs = min(min_common, rule.quote_words)
        lcs = _max_window_lcs(
            item.tolist(), context.tolist(), ceil(rule.stretch * len(item)), min_lcs
        )
        if lcs < min_lcs:
            return None
        answer_context = document[start : end + len(answer) + PASSAGE_WORDS]
        has_answer = (
            answer if len(answer) else item[-_SUFFIX_WORDS:]
        ).tobytes() in answer_context.tobytes()
        is_paraphrase = lcs >= min_common and (
            has_answer or lcs >= rule.min_overlap * len(item)
        )
        return (
            (lcs / len(item), has_answer)
            if is_paraphrase or _shares_ngram(context, item, rule.quote_words)
            else None
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _shares_ngram(words: np.ndarray, item: np.ndarray, length: int) -> bool:
    def get_ngrams(text: np.ndarray) -> set[bytes]:
        return {
            text[start : start + length].tobytes()
            for start in range(len(text) - length + 1)
        }

    return not get_ngrams(words).isdisjoint(get_ngrams(item))


def _max_window_lcs(
    item: list[int], words: list[int], window_size: int, min_lcs: float
) -> int:
    """Return the item's maximum LCS length over sliding windows of `words`, or 0 if its upper bound is below `min_lcs`."""
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    masks = [word_masks.get(word, 0) for word in words]
    upper_bound = lcs_length([mask for mask in masks if mask], len(item))
    best = 0
    for start, mask in enumerate(masks if upper_bound >= min_lcs else []):
        if (
            mask
            and (
                best := max(
                    best, lcs_length(masks[start : start + window_size], len(item))
                )
            )
            == upper_bound
        ):
            break
    return best
