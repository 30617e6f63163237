"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegrade.llm.jobs import personal_data_spans
from lakegrade.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_by_patterns,
    redact_spans,
    tag_texts,
)
from lakegrade.llm.personal_patterns import PII_KINDS, Span, find_pattern_spans
from lakegrade.llm.tables import read_documents
from lakegrade.llm.tagger import Tagger
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_dicts, values

CARD_NUMBER = "4539148803436467"


def find_reference_matches(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda value: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda value: max(
            map(int, value.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda value: 9
        <= len(extract_digits(value))
        <= 15,
    }
    candidates = [
        (kind, match)
        for kind, pattern in enumerate(validators)
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in candidates
        if validators[match.re.pattern](match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, samples):
    return fit_tagger(
        label_by_patterns(
            read_documents(spark, str(samples / "sf0.1")).filter("doc_id >= 2000")
        )
    )


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.. -+(\né0",
                "b.c",
                "a@b.c",
                "1.",
                "255.",
                "256",
                "0012",
                "5550100",
                CARD_NUMBER,
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


def test_long_character_runs_avoid_quadratic_backtracking():
    text = "a" * 500_000 + " @ " + "1" * 500_000 + " " + "0" * 5000 + ".1.2.3"
    assert find_pattern_spans(text) == [(1, 1_000_004, len(text))]


def make_tiny_tagger():
    rng = np.random.default_rng(1)
    return Tagger(
        *(
            weights + rng.normal(0, 0.8, weights.shape)
            for weights in Tagger.untrained(2, 3, 2, rng)
        )
    )


def test_gradient_matches_finite_differences():
    tagger = make_tiny_tagger()
    symbols = np.array([[1, 2], [3, 1], [2, 2], [0, 3], [1, 1]])
    tags = np.array([[0, 2], [1, 0], [2, 3], [2, 4], [0, 1]])
    loss, gradients = tagger.loss_and_gradient(symbols, tags)
    for weights, analytic_grad in zip(tagger, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numeric_grad = (tagger.loss_and_gradient(symbols, tags)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert numeric_grad == pytest.approx(analytic_grad[index], abs=1e-4)


def test_decode_returns_most_likely_path():
    tagger = make_tiny_tagger()
    windows = np.random.default_rng(2).integers(128, size=(4, 6))
    paths = list(product(range(5), repeat=4))
    for window, decoded in zip(windows.T, tagger.decode(windows).T):
        losses = np.array(
            [
                tagger.loss_and_gradient(window[:, None], np.array(path)[:, None])[0]
                for path in paths
            ]
        )
        assert np.exp(-losses).sum() == pytest.approx(1)
        assert tuple(decoded) == paths[losses.argmin()]


def test_tagger_has_high_precision_and_recall_on_held_out_spans(spark, samples, tagger):
    texts = values(
        read_documents(spark, str(samples / "sf0.1")).filter("doc_id < 2000"),
        "text",
        by="doc_id",
    )
    labelled = {
        (i, span)
        for i, text in enumerate(texts)
        for span in find_pattern_spans(text, check_cards=False)
    }
    predicted = {
        (i, span) for i, spans in enumerate(tag_texts(tagger, texts)) for span in spans
    }
    assert len(labelled & predicted) >= 0.95 * max(len(labelled), len(predicted), 100)


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = generate_text(Random(1), 300)
    phone = "+1 (202) 555-0143"
    texts = [f"{filler[:offset]} {phone} {filler[:60]}" for offset in range(250, 750)]
    assert tag_texts(tagger, texts) == [
        [Span(3, offset + 1, offset + 18)] for offset in range(250, 750)
    ]


def test_tagger_detects_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    pii_variants = [
        "anna.berg [at] example.org",
        "10[.]20[.]30[.]40",
        "4539.1488.0343.6467",
        "(202) 555-0143",
    ]
    non_pii = [
        "2024-02-01 10:15:00",
        "1,250,000.00",
        "3.12.1",
        "d720805319a5f323fa1121873",
        "4539148a03436467",
    ]
    docs_df = documents(
        spark,
        [
            f"é😀 see {value} for more"
            for value in [*pii_variants, *non_pii, "ann@example.org"]
        ],
    )
    result_df = find_personal_data(docs_df, tagger)
    tagger_spans = [
        [{"kind": k, "start": 7, "end": 7 + len(v), "by_pattern": False}]
        for k, v in zip(PII_KINDS, pii_variants)
    ]
    pattern_spans = [{"kind": "email", "start": 7, "end": 22, "by_pattern": True}]
    assert values(result_df, "spans", by="doc_id") == [
        *tagger_spans,
        *[[]] * len(non_pii),
        pattern_spans,
    ]
    assert (
        values(result_df.withColumn("clean", redact_spans()), "clean", by="doc_id")[3]
        == "é😀 see <phone> for more"
    )


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, odd_docs, tagger):
    result_df = find_personal_data(odd_docs, tagger)
    assert result_df.columns == odd_docs.columns
    assert [row["spans"] for row in collect_dicts(result_df)] == [[]] * len(
        make_edge_case_rows()
    )
    assert result_df.filter(~redact_spans().eqNullSafe(result_df["text"])).isEmpty()
    long_text = generate_text(Random(2), 120_000) + " 202-555-0143"
    [[span]] = values(
        find_personal_data(documents(spark, [long_text]), tagger), "spans", by="doc_id"
    )
    assert long_text[span["start"] : span["end"]] == "202-555-0143"


def test_falls_back_to_patterns_without_labelled_spans(spark, odd_docs):
    assert fit_tagger(label_by_patterns(odd_docs)) is None
    result_df = find_personal_data(
        documents(spark, [f"+{CARD_NUMBER}@x.example"]), None
    ).withColumn("clean", redact_spans())
    [row] = collect_dicts(result_df)
    assert ([span["kind"] for span in row["spans"]], row["clean"]) == (
        ["email", "card"],
        "<email>",
    )


def test_job_reports_all_pattern_matches(spark, sample_dir, sample_texts):
    rows = collect_dicts(personal_data_spans(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        expected_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}"
            for kind, start, end in find_reference_matches(text)
        ]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in PII_KINDS
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        assert expected_spans or not row["spans"] or re.search(r"[0-9]{4}", text)
