"""Document quality scoring with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is linear and its normal
equations can be accumulated per partition. Isotonic regression, fitted on out-of-fold predictions, then maps ridge
scores to the fraction of high-quality documents. All labelled rows are used for training.

Null text is scored as empty text, and long text is never truncated. Identical texts get identical scores, and the
threshold is inclusive. Duplicate rows count as separate examples, and rows with a null id are scored but excluded from
training. Other columns pass through. Training on an empty table gives a model that always scores 0.5.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, stddev_pop, xxhash64

from lakegrade.llm.arrays import (
    GOLDEN_RATIO_64,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from lakegrade.llm.reduction import reduce_arrays
from lakegrade.llm.texts import (
    SPLIT_AT_WHITE_SPACE,
    select_id_and_text,
    map_texts,
    apply_text_udf,
    to_utf8_buffer,
    word_hashes,
)
from lakegrade.operators.matrices import to_lists, to_matrix
from lakegrade.workspace import checkpoint_dataframe

MIN_SCORE = 0.3

# Byte classes used for ratio features: uppercase, digits, punctuation, exclamation marks, other symbols, newlines.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-?",
    "!",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_KIND_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_KINDS, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 6
_NUM_FOLDS = 4
_SCORE_RANGE = (-0.5, 1.5)
_SCORE_BINS = 1000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per full text: word count, word lengths, repetition ratios and byte class ratios."""
    data, byte_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    class_positions = [
        np.flatnonzero(byte_classes == class_id)
        for class_id, _ in enumerate(_BYTE_KINDS, 1)
    ]
    class_counts = [
        np.diff(np.searchsorted(positions, byte_offsets))
        for positions in class_positions
    ]
    byte_ratios = np.array(class_counts) / np.maximum(np.diff(byte_offsets), 1)

    words, word_lengths, offsets = word_hashes(texts, SPLIT_AT_WHITE_SPACE)
    word_counts = np.diff(offsets)
    doc_indices = parent_indices(word_counts).view(np.uint64)
    prev_words = np.roll(words, 1) * ~run_start_mask(doc_indices)

    def is_repeat(hashes: np.ndarray) -> np.ndarray:
        return ~run_start_mask(
            np.sort(doc_indices << np.uint64(40) | hashes >> np.uint64(24))
        )

    masks = (
        word_lengths <= 3,
        words == prev_words,
        is_repeat(words),
        is_repeat(words + prev_words * GOLDEN_RATIO_64),
    )
    word_ratios = np.array(
        [segment_sums(mask, offsets, np.int64) for mask in masks]
    ) / np.maximum(word_counts, 1)
    log_sizes = np.log1p(
        [word_counts, segment_sums(word_lengths, offsets) / np.maximum(word_counts, 1)]
    )
    return np.vstack([log_sizes, np.sqrt(word_ratios), np.sqrt(byte_ratios)]).T


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner product approximates a Gaussian kernel. The last is a constant intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(cls, bandwidths: np.ndarray, count: int, seed: int) -> FourierFeatures:
        """Sample `count` random features for the kernel `exp(-|(x - y) / bandwidths|^2 / 2)`."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), count)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on Fourier features, with an isotonic calibration curve defined by `knots` and `levels`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null or empty text is scored on all-zero statistics."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(text_statistics(texts)) @ self.weights,
                    self.knots,
                    self.levels,
                )
            )

        return apply_text_udf(predict_proba, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents that have a `quality` of 1 or 0 in `labels`. Scores depend only on the text.

    `bandwidth` is the kernel bandwidth, in standard deviations of each statistic. Null labels are ignored, and multiple
    labels for one `doc_id` are averaged. If no document is labelled, every text scores 0.5.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .dropna()
    )
    doc_stats = map_texts(
        select_id_and_text(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "point": to_lists(text_statistics(batch["text"])),
        },
        "doc_id long, point array<double>",
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    fold = pmod(xxhash64("point"), lit(_NUM_FOLDS)).alias("fold")
    examples = checkpoint_dataframe(
        doc_stats.join(targets, "doc_id").select("point", "target", fold)
    )

    stddevs = examples.agg(
        *[stddev_pop(col("point")[i]) for i in range(_NUM_STATISTICS)]
    ).first()
    fourier = FourierFeatures.drawn(
        bandwidth * np.array([max(std or 0, 0.05) for std in stddevs]), features, seed
    )
    fold_equations = _normal_equations(examples, fourier)
    total_equations = fold_equations.sum(axis=0)
    cv_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, penalty)
            for held_out in fold_equations
        ]
    )
    knots, levels = fit_isotonic_curve(*_score_histogram(examples, fourier, cv_weights))
    return QualityModel(fourier, _solve_ridge(total_equations, penalty), knots, levels)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with their columns unchanged."""
    return docs.filter(model.score() >= min_score)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, target_sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run pool adjacent violators (PAVA) on ascending score bins and return each pool's mean score and mean target."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, target_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.array(pools or [[2.0, 0.0, 1.0]]).T
    return score_sums / counts, np.clip(target_sums / counts, 0, 1)


def _normal_equations(examples: DataFrame, fourier: FourierFeatures) -> np.ndarray:
    """Return each fold's Gram matrix `X.T @ X`, with `X.T @ y` appended as the last column."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = np.column_stack(
            [fourier(to_matrix(batch["point"])), batch["target"].to_numpy()]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            acc[fold] += (fold_rows.T @ fold_rows)[:-1]

    num_features = len(fourier.phases) + 1
    return reduce_arrays(
        examples, accumulate, (_NUM_FOLDS, num_features, num_features + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, fourier: FourierFeatures, cv_weights: np.ndarray
) -> np.ndarray:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        scores_by_fold = fourier(to_matrix(batch["point"])) @ cv_weights.T
        scores = np.clip(
            scores_by_fold[np.arange(len(batch)), batch["fold"].to_numpy()],
            *_SCORE_RANGE,
        )
        for histogram, weights in zip(acc, (None, scores, batch["target"].to_numpy())):
            histogram += np.histogram(
                scores, _SCORE_BINS, _SCORE_RANGE, weights=weights
            )[0]

    return reduce_arrays(examples, accumulate, (3, _SCORE_BINS))
