"""Tests for benchmark decontamination, using synthetic benchmark items and paraphrases."""

import re
from collections import Counter
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegrade.llm.decontamination import (
    LeakRule,
    _LcsUpperBounds,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from lakegrade.llm.jobs import benchmark_contamination
from lakegrade.llm.latent_space import Passages, fit_latent_space, hash_normalized_words
from lakegrade.llm.tables import read_corpus_table
from lakegrade.llm.texts import select_id_and_text
from lakegrade.operators.frames import create_literal_df
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def make_benchmark_df(spark, texts):
    return create_literal_df(spark, enumerate(texts), "item_id bigint, text string")


@settings(max_examples=300)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(left) + 1)
    for right_char in right:
        prev_row, row = row, [0]
        for pos, left_char in enumerate(left):
            row.append(
                prev_row[pos] + 1
                if left_char == right_char
                else max(row[-1], prev_row[pos + 1])
            )
    masks = [
        sum(1 << pos for pos, left_char in enumerate(left) if left_char == right_char)
        for right_char in right
    ]
    assert lcs_length(masks, len(left)) == row[-1]


def test_upper_bound_never_underestimates_lcs_length():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 1, 5, 30, 63, 64, 65, 200])
    items = [rng.integers(9, size=size) for size in sizes]
    words = rng.integers(9, size=150)
    item_ids, (starts, ends) = rng.integers(1, len(sizes), 200), np.sort(
        rng.integers(151, size=(2, 200)), axis=0
    )
    table = _LcsUpperBounds(np.concatenate(items).view(np.uint64), sizes)
    spans = (item_ids, words.view(np.uint64), starts, ends)
    min_lengths = 0.4 * sizes
    upper_bounds = table.of(*spans)
    assert (
        sorted(table.reaching(min_lengths, *spans))
        == np.flatnonzero(upper_bounds >= min_lengths[item_ids]).tolist()
    )
    for item_id, start, end, upper_bound in zip(item_ids, starts, ends, upper_bounds):
        item = items[item_id]
        masks = [
            sum(1 << pos for pos in np.flatnonzero(item == word).tolist())
            for word in words[start:end]
        ]
        exact = lcs_length(masks, len(item))
        assert upper_bound == exact if len(item) <= 64 else upper_bound >= exact


def test_upper_bound_only_looks_up_benchmark_words(monkeypatch):
    table = _LcsUpperBounds(np.arange(1, 7, dtype=np.uint64), np.array([4, 2]))
    words = np.arange(100, 1100, dtype=np.uint64)
    words[[0, 300, 301, 600, 999]] = [1, 3, 5, 2, 4]
    lookups, original_slot = [], table._slot
    monkeypatch.setattr(
        table,
        "_slot",
        lambda hashes: lookups.extend(hashes.tolist()) or original_slot(hashes),
    )
    item_ids, starts, ends = np.array(
        [(0, 0, 1000), (0, 1, 999), (0, 1, 300), (1, 301, 302), (1, 1000, 1000)]
    ).T
    assert table.of(item_ids, words, starts, ends).tolist() == [3, 1, 0, 1, 0]
    assert table.of(
        item_ids[2:3], words[1:300], np.array([0]), np.array([299])
    ).tolist() == [0]
    assert lookups == [1, 3, 5, 2, 4]


def test_distributed_svd_matches_dense_svd(spark):
    rng = Random(3)
    topics = [generate_text(rng, 9).split() for _ in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=90)) for i in range(60)]
    queries, corpus = (
        Passages.sliding(*hash_normalized_words(pa.array(batch)))
        for batch in ([*map(" ".join, topics)], texts)
    )
    space = fit_latent_space(
        select_id_and_text(documents(spark, texts)).repartition(4), queries, rank=16
    )

    query_matrix, corpus_matrix = (
        space.matrix(p).times(np.eye(len(space.idf)), len(p.text))
        for p in (queries, corpus)
    )
    assert space.idf == pytest.approx(
        1 + np.log((1 + len(corpus_matrix)) / (1 + (corpus_matrix > 0).sum(axis=0)))
    )
    sq_norms = (query_matrix**2).sum(axis=1, keepdims=True)
    matrix = np.vstack(
        [
            query_matrix / np.sqrt(sq_norms * len(query_matrix)),
            corpus_matrix / np.sqrt(sq_norms.mean() * len(corpus_matrix)),
        ]
    )
    _, singular_values, vt = np.linalg.svd(matrix)
    assert space.singular_values[:5] == pytest.approx(singular_values[:5], rel=0.03)
    assert np.linalg.norm(vt[:5] @ space.basis, axis=1) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("block_bytes", [2**19, 2**16])
def test_detects_only_exact_copies_and_paraphrases(spark, block_bytes):
    rng = Random(4)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(600)]

    def paraphrase(text):
        words = replace_random_words(rng, text, len(text.split()) // 5).upper().split()
        return ",\n".join(
            word if rng.random() < 0.9 else f"{word} indeed" for word in words
        )

    def reorder_words(text):
        return " ".join(sorted(text.split(), key=lambda word: word[::-1]))

    transforms = (
        [str] * 150
        + [paraphrase] * 150
        + [reorder_words] * 50
        + [lambda text: " ".join(text.split()[:5])] * 250
    )
    texts = [
        " ".join(
            [generate_text(rng, i % 90), transform(items[i]), generate_text(rng, i % 7)]
        )
        for i, transform in enumerate(transforms)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (i, i) for i in range(300)
    ]
    assert collect_sorted_tuples(
        leaks_df.filter("doc_id < 150").select("overlap", "answer_found").distinct()
    ) == [(1.0, True)]


def test_flags_low_overlap_paraphrase_only_when_answer_is_present(spark):
    rng = Random(5)
    question = generate_text(rng, 30).split()
    paraphrase = " ".join(
        word if pos % 2 else "else" for pos, word in enumerate(question)
    )
    docs_df = documents(
        spark,
        [
            f"{paraphrase}? It is Forty two.",
            f"{paraphrase}? Nobody knows.",
            "forty two",
        ],
    )
    benchmark_df = create_literal_df(
        spark,
        [(7, " ".join(question), "forty two")],
        "item_id int, text string, key string",
    )
    leaks_df = find_leaks(
        docs_df, benchmark_df, LeakRule(min_overlap=0.7), answer="key"
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "answer_found") == [
        (0, 7, True)
    ]


@pytest.mark.parametrize(
    ("share", "answer"),
    [
        pytest.param(
            0.4,
            "forty two",
            marks=pytest.mark.xfail(strict=True, reason="one stays under min_cosine"),
        ),
        (0.5, "forty two"),
        (0.6, ""),
    ],
)
def test_detects_paraphrases_that_replace_rare_words(
    spark, sample_dir, sample_texts, share, answer
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def paraphrase(item):
        num_retained = max(ceil(share * len(item)), LeakRule().min_common_words)
        retained_positions = sorted(
            range(len(item)), key=lambda pos: -word_counts[item[pos]]
        )[:num_retained]
        return " ".join(
            [
                *[
                    word if pos in retained_positions else "else"
                    for pos, word in enumerate(item)
                ],
                answer,
            ]
        )

    items = [
        tokenize(text)
        for (text,) in collect_sorted_tuples(
            read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    word_counts = Counter(
        word for text in sample_texts.values() for word in tokenize(text)
    )
    rows = [
        (item_id, " ".join(item), "forty two") for item_id, item in enumerate(items)
    ]
    benchmark_df = create_literal_df(
        spark, rows, "item_id int, text string, key string"
    )
    leaks_df = find_leaks(
        documents(spark, [*map(paraphrase, items), *sample_texts.values()]),
        benchmark_df,
        answer="key",
    )
    injected_leaks_df = leaks_df.filter(f"doc_id < {len(items)}")
    assert collect_sorted_tuples(injected_leaks_df, "doc_id", "item_id") == [
        (i, i) for i in range(len(items))
    ]


def test_flags_long_excerpt_of_much_longer_item(spark):
    rng = Random(6)
    item = generate_text(rng, 400).split()
    texts = [
        " ".join(
            [generate_text(rng, 50), *item[100 : 100 + length], generate_text(rng, 50)]
        )
        for length in (30, 19)
    ]
    assert collect_sorted_tuples(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, [" ".join(item)])),
        "doc_id",
    ) == [(0,)]


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    long_text = make_edge_case_rows()[5]["text"]
    null_id_text = make_edge_case_rows()[7]["text"]
    items = [
        None,
        "",
        "the",
        " ".join(long_text.split()[-20:]),
        null_id_text,
        null_id_text,
    ]
    cleaned_df = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert_same_rows(
        cleaned_df,
        [
            row
            for row in collect_dicts(odd_docs)
            if row["text"] not in (long_text, null_id_text)
        ],
    )
    assert find_leaks(odd_docs, make_benchmark_df(spark, [])).isEmpty()
    assert find_leaks(odd_docs.limit(0), make_benchmark_df(spark, items)).isEmpty()


def test_job_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = [
        text
        for (text,) in collect_sorted_tuples(
            read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sample_texts.items()
    ]
    assert (
        collect_sorted_tuples(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
