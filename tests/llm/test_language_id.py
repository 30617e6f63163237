"""Tests for language identification, using held-out documents and synthetic languages."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lakegrade.llm.jobs import predicted_languages
from lakegrade.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from lakegrade.llm.tables import read_documents
from tests.llm.support import documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples, values

ALPHABETS = [
    "abcde",
    "cdefg",
    "fghij",
    "klmno",
    "mnopq",
    "rstuv",
    "vwxyz",
    "абвгд",
    "αβγδε",
    "日本語文字",
    "aeiouy",
]


def generate_text_from_alphabet(rng, alphabet, num_words):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = collect_dicts(
        predicted_languages(spark, sample_dir).join(labels_df, "doc_id", "full")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.97
    )


def test_supports_more_than_eight_languages_with_sampled_training_data(spark):
    rng = Random(1)
    training_rows = [
        {"text": generate_text_from_alphabet(rng, alphabet, 80), "lang": alphabet}
        for alphabet in ALPHABETS * 40
    ]
    filters = fit_language_filters(
        documents(spark, training_rows), training_bytes=12_000
    )
    texts = [
        generate_text_from_alphabet(rng, alphabet, 12).upper() for alphabet in ALPHABETS
    ]
    mixed_text = f"{generate_text_from_alphabet(rng, ALPHABETS[0], 2000)} {generate_text_from_alphabet(rng, ALPHABETS[3], 3000)}"
    predictions_df = identify_languages(documents(spark, [*texts, mixed_text]), filters)
    assert values(predictions_df, "lang_pred", by="doc_id") == [
        *ALPHABETS,
        ALPHABETS[3],
    ]


def test_coverage_corrects_for_false_positives_in_saturated_filter():
    noise = (np.random.default_rng(0).random((1, 2**21)) < 0.7).astype(np.uint8)
    texts = pa.array(
        [generate_text_from_alphabet(Random(2), "abcdefghijklmnopqrstuvwxyz", 5000)]
    )
    uncorrected, corrected = (
        LanguageFilters(("noise",), noise, np.array([rate])) for rate in (0, 0.49)
    )
    assert uncorrected.coverage(texts).item() == pytest.approx(0.49, abs=0.03)
    assert corrected.coverage(texts).item() < 0.06


def test_handles_edge_case_rows(spark, odd_docs):
    predictions_df = identify_languages(odd_docs, fit_language_filters(odd_docs))
    for row in collect_dicts(predictions_df):
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert (row["lang_pred"], row["score"] > 0, row["a.b"]) == (
            "xx" if has_letter else "und",
            has_letter,
            "a.b",
        )
    unlabelled_df = documents(spark, [generate_text(Random(3), 9)])
    assert collect_sorted_tuples(
        identify_languages(unlabelled_df, fit_language_filters(unlabelled_df)),
        "lang_pred",
    ) == [("und",)]
