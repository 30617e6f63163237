"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix has one row per corpus or query passage and one column per query term, since other terms cannot match
a passage to a query. The corpus and the queries get equal total weight, so the top components capture rare query terms
as well as corpus topics. The matrix is never materialised: the first pass approximates its range with a random sign
projection, and the second solves the reduced problem within that range.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakegrade.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from lakegrade.llm.reduction import reduce_arrays
from lakegrade.llm.texts import SPLIT_AT_PUNCTUATION, split_text_batches, word_hashes
from lakegrade.llm.workers import broadcast_model

PASSAGE_WORDS = 32
NUM_TERM_BUCKETS = 2**18

_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 8
_TERM_WEIGHT = (1 + np.log(np.maximum(np.arange(PASSAGE_WORDS + 1), 1))).astype(
    np.float32
)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        counts = np.bincount(self.rows, minlength=n_rows)
        offsets = lengths_to_offsets(counts)
        product = np.zeros((n_rows, dense.shape[1]), dense.dtype)
        for count in np.unique(counts[counts > 0]):
            rows = np.flatnonzero(counts == count)
            entries = offsets[rows, None] + np.arange(count)
            product[rows] = (
                self.values[entries][:, None]
                @ dense.take(self.columns[entries], axis=0)
            )[:, 0]
        return product

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        order = np.argsort(self.columns)
        return SparseMatrix(self.columns[order], self.rows[order], self.values[order])


class Passages(NamedTuple):
    """Text spans, each with its source `text` index, its `start` word offset in that text and its term frequencies."""

    text: np.ndarray
    start: np.ndarray
    terms: SparseMatrix

    @classmethod
    def cut(
        cls,
        words: np.ndarray,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> Passages:
        """Extract spans of at most `PASSAGE_WORDS` from the texts delimited by `offsets`. Terms are hashed words."""
        terms = np.append(
            (words % np.uint64(NUM_TERM_BUCKETS)).astype(np.int32),
            np.zeros(PASSAGE_WORDS, np.int32),
        )
        windows = np.lib.stride_tricks.sliding_window_view(terms, PASSAGE_WORDS)[
            offsets[text_idx] + start
        ]
        windows[np.arange(PASSAGE_WORDS) >= (end - start)[:, None]] = NUM_TERM_BUCKETS
        windows.sort(axis=1)
        is_run_start = run_start_mask(windows.ravel())
        is_run_start[::PASSAGE_WORDS] = True
        indices = np.flatnonzero(is_run_start)
        term_ids = windows.take(indices)
        counts = np.diff(indices, append=windows.size)
        valid = term_ids < NUM_TERM_BUCKETS
        return cls(
            text_idx,
            start,
            SparseMatrix(
                indices[valid] // PASSAGE_WORDS,
                term_ids[valid],
                _TERM_WEIGHT.take(counts[valid]),
            ),
        )

    @classmethod
    def sliding(cls, words: np.ndarray, offsets: np.ndarray) -> Passages:
        """Split each text into sliding-window passages with 50% overlap, covering every word."""
        sizes = np.diff(offsets)
        counts = np.where(sizes > 0, np.maximum((sizes - 1) // _STRIDE, 1), 0)
        text_idx = parent_indices(counts)
        start = _STRIDE * concat_ranges(0, counts)
        return cls.cut(
            words,
            offsets,
            text_idx,
            start,
            np.minimum(start + PASSAGE_WORDS, sizes[text_idx]),
        )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and ASCII punctuation."""
    words, _, offsets = word_hashes(pc.utf8_lower(texts), SPLIT_AT_PUNCTUATION)
    return words, offsets


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: each term's `column` (or -1), each column's `idf`, right singular vectors and singular values."""

    column: np.ndarray
    idf: np.ndarray
    basis: np.ndarray | None = None
    singular_values: np.ndarray | None = None

    def matrix(self, passages: Passages) -> SparseMatrix:
        """Build the TF-IDF matrix, with one row per passage."""
        columns = self.column.take(passages.terms.columns)
        known = np.flatnonzero(columns >= 0)
        columns = columns[known]
        return SparseMatrix(
            passages.terms.rows[known],
            columns,
            passages.terms.values[known] * self.idf.take(columns),
        )

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages into the latent space."""
        return self.matrix(passages).times(self.basis, len(passages.text))


def fit_latent_space(texts: DataFrame, queries: Passages, rank: int) -> LatentSpace:
    """Fit a latent space of at most `rank` dimensions on all passages of `texts` and on the `queries`."""
    vocabulary = np.unique(queries.terms.columns)
    term_to_column = np.full(NUM_TERM_BUCKETS, -1, np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary))
    space = LatentSpace(term_to_column, np.ones(len(vocabulary), np.float32))
    n_probes = rank + _OVERSAMPLING
    n_queries = len(queries.text)
    n_passages, doc_freqs, corpus_sketch = _sketch_corpus(texts, space, n_probes)

    space = replace(
        space, idf=(1 + np.log((1 + n_passages) / (1 + doc_freqs))).astype(np.float32)
    )
    tfidf = space.matrix(queries)
    squared_norms = np.bincount(tfidf.rows, tfidf.values**2)
    tfidf = tfidf._replace(
        values=tfidf.values / np.sqrt(squared_norms * n_queries)[tfidf.rows]
    )
    corpus_weight = 1 / (max(n_passages, 1) * squared_norms.mean())
    query_sketch = tfidf.transposed().times(
        _random_signs(np.arange(n_queries), n_probes).astype(float), len(vocabulary)
    )
    range_basis = np.linalg.qr(
        query_sketch + np.sqrt(corpus_weight) * space.idf[:, None] * corpus_sketch
    ).Q

    projected = tfidf.times(range_basis, n_queries)
    corpus_gram = _corpus_gram_matrix(
        texts, replace(space, basis=range_basis.astype(np.float32))
    )
    gram = projected.T @ projected + corpus_weight * corpus_gram
    eigvals, eigvecs = (array[..., ::-1][..., :rank] for array in np.linalg.eigh(gram))
    return replace(
        space,
        basis=(range_basis @ eigvecs).astype(np.float32),
        singular_values=np.sqrt(np.abs(eigvals)),
    )


def _random_signs(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of `count` pseudorandom signs for each key."""
    bits = mix64(
        mix64(keys.astype(np.uint64))[:, None]
        + GOLDEN_RATIO_64 * np.arange(1, count // 64 + 2, dtype=np.uint64)
    )
    return np.unpackbits(bits.view(np.uint8), axis=1, count=count) * np.float32(2) - 1


def _sketch_corpus(
    texts: DataFrame, space: LatentSpace, n_probes: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the passage count, the number of passages per term, and a random sign projection of the term frequencies.

    IDF scales entire rows of the projection, so it can be applied afterwards.
    """
    broadcast_space = broadcast_model(texts.sparkSession, space)
    n_terms = len(space.idf)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in split_text_batches([batch]):
            passages = Passages.sliding(*hash_normalized_words(sub_batch["text"]))
            keys = (
                (sub_batch["doc_id"].fill_null(0).to_numpy()[passages.text] << 24)
                - passages.start
                - 1
            )
            term_matrix = broadcast_space.value.matrix(passages).transposed()
            total[:-1, 1:] += term_matrix.times(_random_signs(keys, n_probes), n_terms)
            total[:, 0] += np.append(
                np.bincount(term_matrix.rows, minlength=n_terms), len(keys)
            )

    total = reduce_arrays(texts, accumulate, (n_terms + 1, n_probes + 1))
    return total[-1, 0], total[:-1, 0], total[:-1, 1:]


def _corpus_gram_matrix(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    broadcast_space = broadcast_model(texts.sparkSession, space)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in split_text_batches([batch]):
            projected = broadcast_space.value.project(
                Passages.sliding(*hash_normalized_words(sub_batch["text"]))
            )
            total += projected.T @ projected

    return reduce_arrays(texts, accumulate, (space.basis.shape[1],) * 2)
