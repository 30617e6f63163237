"""Tests for the quality classifier's components and its accuracy on held-out labels."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lakegrade.llm.jobs import quality_scores
from lakegrade.llm.quality_classifier import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    text_statistics,
)
from lakegrade.llm.tables import SCHEMAS, read_corpus_table
from lakegrade.operators.frames import create_literal_df
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples, values


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["labels"])


def test_text_statistics_match_expected_values_regardless_of_adjacent_rows():
    text = "Go go GO! 12345\n"
    word_ratios = np.array([3, 1, 1, 0]) / 4
    byte_ratios = np.array([3, 5, 0, 1, 0, 1]) / 16
    statistics = text_statistics(pa.array(["go", "", text, "12345"]))
    assert statistics[2] == pytest.approx(
        [np.log(5), np.log(4), *np.sqrt(word_ratios), *np.sqrt(byte_ratios)]
    )
    assert not statistics[1].any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.drawn(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    counts = np.array([1.0, 3, 0, 1, 2])
    knots, levels = fit_isotonic_curve(
        counts, counts * [0, 1, 2, 3, 4], counts * [0.1, 0.6, 0, 0.2, 0.9]
    )
    assert (list(knots), list(levels)) == (
        pytest.approx([0, 1.5, 4]),
        pytest.approx([0.1, 0.5, 0.9]),
    )


def test_distributed_fit_matches_ridge_solution_and_scores_are_calibrated(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, 60).upper() if i % 2 else generate_text(rng, 60)
        for i in range(3000)
    ]
    labels = np.array(
        [rng.random() < (0.2 if i % 2 else 0.7) for i in range(3000)], int
    )
    docs_df = documents(spark, texts).repartition(5)
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, enumerate(labels.tolist())),
        features=32,
        penalty=1.0,
    )

    design_matrix = model.features(text_statistics(pa.array(texts)))
    assert model.weights == pytest.approx(
        np.linalg.solve(
            design_matrix.T @ design_matrix + np.eye(33), design_matrix.T @ labels
        )
    )
    scores = np.array(
        values(docs_df.withColumn("score", model.score()), "score", by="doc_id")
    )
    assert (scores[::2].mean(), scores[1::2].mean()) == pytest.approx(
        (0.7, 0.2), abs=0.04
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir, sample_texts):
    rows = collect_dicts(quality_scores(spark, sample_dir))
    labels = dict(collect_sorted_tuples(read_corpus_table(spark, sample_dir, "labels")))
    assert len(rows) == len(sample_texts)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.9


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (-2, 0),
        (3, 1),
        (3, 1),
        (4, None),
        (None, 1),
        (2**62, 1),
        (2**62, 0),
        (99, 0),
    ]
    model = fit_quality_model(odd_docs, make_labels_df(spark, labels))
    scores = dict(collect_sorted_tuples(odd_docs.select("doc_id", model.score())))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-2] == scores[-1]
    )
    assert_same_rows(
        drop_low_quality(
            odd_docs, fit_quality_model(odd_docs, make_labels_df(spark, []))
        ),
        odd_docs,
    )
