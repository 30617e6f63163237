"""The near-duplicate similarity rule, and pairwise matching of the few hundred texts that one task compares."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from lakegrade.llm import set_sketch
from lakegrade.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from lakegrade.llm.texts import SPLIT_AT_WHITE_SPACE, word_hashes

BAND_REGISTERS = 4


@dataclass(frozen=True)
class Resemblance:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `shingle_words` forms a single
    shingle, and a text with no words never matches. Sketches have `bands` LSH bands. The false negative rate is about
    `miss_rate` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    miss_rate: float = 1e-6

    @property
    def shared_bands(self) -> int:
        """The minimum number of bands a candidate pair must share, derived from `miss_rate`."""
        return max(
            1, self._least_successes(self.bands, (self.percent / 100) ** BAND_REGISTERS)
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity a candidate pair must reach, derived from `miss_rate`."""
        num_registers = self.bands * BAND_REGISTERS
        return self._least_successes(num_registers, self.percent / 100) / num_registers

    def _least_successes(self, trials: int, probability: float) -> int:
        pmf = (
            comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
            for k in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, and the per-text offsets."""
        words, _, word_offsets = word_hashes(texts, SPLIT_AT_WHITE_SPACE)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        # Zero-pad each text so that a short text still produces one full shingle.
        starts = lengths_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = mix64(hashes[:-1]) + padded[shift:]
        shingles = hashes[concat_ranges(starts[:-1], shingle_counts)]
        offsets = lengths_to_offsets(shingle_counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def describe(self, batch: pa.RecordBatch) -> dict:
        """Return the batch's columns plus each text's `shingles`, `n_shingles`, 128-bit `fingerprint` and `sketch`."""
        shingles, offsets = self.shingle_sets(batch["text"])
        fingerprints = np.column_stack(
            [
                segment_sums(mix64(shingles), offsets),
                segment_sums(mix64(shingles + GOLDEN_RATIO_64), offsets),
            ]
        )
        sketches = set_sketch.build_sketches(
            shingles, offsets, self.bands * BAND_REGISTERS
        )
        row_offsets = np.arange(len(offsets))
        return dict(zip(batch.column_names, batch.columns)) | {
            "shingles": to_binary_array(shingles, offsets),
            "n_shingles": np.diff(offsets),
            "fingerprint": to_binary_array(fingerprints, 2 * row_offsets),
            "sketch": to_binary_array(sketches, sketches.shape[1] * row_offsets),
        }

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) that merge the tile's existing components wherever two texts are near duplicates.

        If any rows are flagged `across`, only flagged/unflagged pairs are compared. A pair must pass the shared-band
        and estimated-similarity filters before its exact intersection is computed. Already connected pairs are skipped.
        """
        sketches = np.array(
            [
                np.frombuffer(buffer, set_sketch.REGISTER_TYPE)
                for buffer in tile["sketch"].to_pylist()
            ]
        )
        sets = [
            np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        bands = sketches.view(np.uint64)
        initial_labels = tile["component"].to_numpy()
        across = tile["across"].to_numpy()
        labels = initial_labels.copy()
        min_shared_bands = self.shared_bands
        min_estimate = self.least_estimate
        for row in np.flatnonzero(~across):
            candidates = np.flatnonzero(
                (across if across.any() else np.arange(len(sets)) > row)
                & (labels != labels[row])
            )
            candidates = candidates[
                (bands[candidates] == bands[row]).sum(axis=1) >= min_shared_bands
            ]
            if not len(candidates):
                continue
            estimates = set_sketch.estimate_jaccard(
                sketches[row], sketches[candidates], sizes[row], sizes[candidates]
            )
            candidates = candidates[
                np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
            ]
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                batch, candidates = candidates[:32], candidates[32:]
                batch_shingles = np.concatenate(
                    [sets[candidate] for candidate in batch]
                )
                is_shared = (
                    sets[row].take(
                        np.searchsorted(sets[row], batch_shingles), mode="clip"
                    )
                    == batch_shingles
                )
                overlap = segment_sums(
                    is_shared, lengths_to_offsets(sizes[batch]), np.int64
                )
                to_merge = labels[
                    [
                        row,
                        *batch[
                            100 * overlap
                            >= self.percent * (sizes[row] + sizes[batch] - overlap)
                        ],
                    ]
                ]
                if len(to_merge) > 1:
                    labels[np.isin(labels, to_merge)] = to_merge.min()
        edges = np.unique(
            np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
