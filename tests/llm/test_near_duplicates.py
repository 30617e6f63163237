"""Tests for SetSketch and near-duplicate clustering, checked against brute-force results."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, substr

from lakegrade.llm import near_duplicates, set_sketch
from lakegrade.llm.arrays import lengths_to_offsets, mix64
from lakegrade.llm.jobs import near_duplicate_components
from lakegrade.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lakegrade.llm.private_shingles import count_private_shingles
from lakegrade.llm.resemblance import Resemblance
from lakegrade.llm.shared_buckets import find_shared_bucket_members
from lakegrade.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from lakegrade.operators.frames import create_literal_df
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def sketches(*sets, num_registers=4096):
    hashes = mix64(np.concatenate(sets).astype(np.uint64))
    return set_sketch.build_sketches(
        hashes, lengths_to_offsets(np.array([len(s) for s in sets])), num_registers
    )


def brute_force_clusters(texts, rule):
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        n_shingles = max(len(words) - rule.shingle_words + 1, bool(words))
        shingle_sets.append(
            {
                tuple(words[start : start + rule.shingle_words])
                for start in range(n_shingles)
            }
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= rule.percent * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_sketch_merge_and_cardinality_estimation():
    left, right, union, singleton, empty = sketches(
        range(700), range(500, 9000), range(9000), [5], []
    )
    assert (set_sketch.merge_sketches(left, right) == union).all() and not empty.any()
    assert set_sketch.estimate_cardinality(
        np.array([left, union, singleton])
    ) == pytest.approx([700, 9000, 1], rel=0.06)


@pytest.mark.parametrize(
    ("common", "own", "others"),
    [(0, 50, 90), (300, 50, 650), (850, 75, 75), (40, 0, 0)],
)
def test_jaccard_estimate_has_maximum_likelihood(common, own, others):
    left, right = sketches(range(own + common), range(own, own + common + others))
    estimate = set_sketch.estimate_jaccard(left, right, own + common, others + common)
    assert estimate == pytest.approx(common / (common + own + others), abs=0.025)
    if common and own:
        u = (own + common) / (own + others + 2 * common)
        grid = estimate + np.linspace(-0.02, 0.02, 41)
        counts = [(left > right).sum(), (left < right).sum(), (left == right).sum()]
        assert (
            counts @ np.log([u - (1 - u) * grid, 1 - u - u * grid, grid])
        ).argmax() == 20


@pytest.mark.parametrize(
    ("rule", "block_nodes"), [(Resemblance(3, 85), 512), (Resemblance(), 6)]
)
def test_groups_match_brute_force_clusters(spark, rule, block_nodes):
    rng = Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 120)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *[base] * 60,
        *[replace_random_words(rng, base, i % 7) for i in range(150)],
        *[f"{passage} {generate_text(rng, i // 2)}" for i in range(100)],
        *[generate_text(rng, i) for i in range(40)],
        *["Two WORDS", "two\t\nwords ", "two\xa0words", "É a b", "é a b", "", ""],
    ]
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts), rule, block_nodes)
    ) == brute_force_clusters(texts, rule)


def test_counts_private_shingles_across_batches_and_ranges(spark):
    shingles_by_set = {1: range(100), 2: range(90, 130), 3: range(95, 99), 4: [7, 500]}
    rows = [
        (set_id, mix64(np.array(shingles, np.uint64)).tobytes())
        for set_id, shingles in shingles_by_set.items()
    ]
    sets_df = create_literal_df(spark, rows, "set long, shingles binary").repartition(3)
    assert collect_sorted_tuples(
        count_private_shingles(sets_df, most_shingles=5 * 2**20)
    ) == [(1, 89), (2, 30), (4, 1)]


@pytest.mark.parametrize("at_once", [7, 2**18])
def test_returns_exactly_the_members_of_shared_buckets(spark, at_once):
    bands = np.random.default_rng(3).integers([1, 100, 100, 2**60], size=(90, 4))
    rows = [(i - 45, i + 1, sketch.tobytes()) for i, sketch in enumerate(bands)]
    nodes_df = create_literal_df(
        spark, rows, "node long, n_shingles long, sketch binary"
    ).repartition(3)
    members_by_bucket = {}
    for node, n_shingles, bucket in collect_sorted_tuples(
        find_shared_bucket_members(nodes_df, 4, at_once)
    ):
        members_by_bucket.setdefault(bucket, []).append((node, n_shingles))
    buckets = [np.flatnonzero(band == value) for band in bands.T for value in set(band)]
    assert sorted(members_by_bucket.values()) == sorted(
        [rows[i][:2] for i in members] for members in buckets if len(members) > 1
    )


def test_pages_sharing_only_a_template_produce_no_candidate_pairs(spark, monkeypatch):
    node_counts = []
    original_block_pairs = near_duplicates._block_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_block_pairs",
        lambda df: node_counts.append(df.count()) or original_block_pairs(df),
    )
    rng = Random(2)
    template = generate_text(rng, 100)
    docs_df = documents(
        spark, [f"{template} {generate_text(rng, 20)}" for _ in range(1500)]
    )
    assert near_duplicate_groups(docs_df).filter(
        "kept"
    ).count() == 1500 and node_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(group, length):
        return " ".join(f"{group}-{pos}" for pos in range(length))

    texts = [
        make_text(group, length)
        for group in range(200)
        for length in (102, 87 - group % 2)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), Resemblance(3, 85))
    assert collect_sorted_tuples(groups_df.filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(1, 400, 4)
    ]


def test_preserves_edge_case_rows_and_removes_duplicates(spark, odd_docs):
    rows = collect_dicts(odd_docs)
    near_duplicate_df = odd_docs.filter("doc_id = 3").withColumns(
        {"doc_id": lit(53), "text": substr("text", lit(9))}
    )
    assert_same_rows(drop_near_duplicates(odd_docs.union(near_duplicate_df)), rows[:-1])


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_components(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAR_DUPLICATE_COMPONENTS_SQL),
    )
