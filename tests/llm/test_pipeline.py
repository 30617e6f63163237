"""Per-stage and end-to-end tests for the corpus pipeline, plus empty-input tests for all jobs."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

import corpus_pipeline
from lakegrade.llm import jobs
from lakegrade.llm.resemblance import Resemblance
from lakegrade.llm.tables import read_corpus_table
from lakegrade.workspace import checkpoint_dataframe
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    reference_token_ids,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_token_ids import as_bytes
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.test_lost_executors import losing_executors


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, sample_dir, str(output_dir))
    return [
        collect_dicts(spark.read.parquet(f"{output_dir}/{name}").orderBy("doc_id"))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_quality_stage_drops_low_quality_documents(spark, sample_dir, outputs):
    retained_ids = {row["doc_id"] for row in outputs[0]}
    labels = collect_sorted_tuples(read_corpus_table(spark, sample_dir, "labels"))
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_boilerplate_stage_only_removes_lines(outputs):
    input_texts = {row["doc_id"]: row["text"] for row in outputs[0]}
    for row in outputs[1]:
        input_lines = iter(input_texts[row["doc_id"]].split("\n"))
        assert all(line in input_lines for line in row["text"].split("\n")) and row[
            "n_chars"
        ] == len(row["text"])
    assert (
        0
        < sum(row["text"] != input_texts[row["doc_id"]] for row in outputs[1])
        < 0.3 * len(input_texts)
    )
    assert len(outputs[1]) >= 0.99 * len(input_texts)


def test_near_dedup_stage_keeps_first_document_per_cluster(outputs):
    assignments = brute_force_clusters(
        [row["text"] for row in outputs[1]], Resemblance(5, 80)
    )
    assert (
        outputs[2]
        == [
            row
            for row, (*_, is_retained) in zip(outputs[1], assignments)
            if is_retained
        ]
        != outputs[1]
    )


def test_decontamination_stage_drops_documents_containing_benchmark_text(
    spark, sample_dir, sample_texts, outputs
):
    benchmark_texts = [
        text
        for (text,) in collect_sorted_tuples(
            read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    clean_rows = [
        row
        for row in outputs[2]
        if not any(item in sample_texts[row["doc_id"]] for item in benchmark_texts)
    ]
    assert outputs[3] == clean_rows != outputs[2]


def test_packing_stage_packs_all_remaining_documents(outputs):
    token_bytes_by_doc = {}
    for chunk in sorted(outputs[4], key=lambda chunk: chunk["start"]):
        token_bytes_by_doc[chunk["doc_id"]] = (
            token_bytes_by_doc.get(chunk["doc_id"], b"") + chunk["ids"]
        )
    reference_ids = reference_token_ids(
        jobs.PACKING_VOCABULARY, [row["text"] for row in outputs[3]]
    )
    assert token_bytes_by_doc == {
        row["doc_id"]: as_bytes(ids) for row, ids in zip(outputs[3], reference_ids)
    }


def test_packs_one_intact_document_per_near_duplicate_cluster(spark, empty_corpus_dir):
    # The texts and their edits are synthetic.
    rng = Random(1)
    original = "\n".join(generate_text(rng, 40) for _ in range(10))
    unique_texts = [generate_text(rng, 50), generate_text(rng, 50), original]
    texts = [*unique_texts, *[replace_random_words(rng, original, 1) for _ in range(5)]]
    docs_df = documents(
        spark, [{"source": "site", "text": f"{text}\nFoot"} for text in texts]
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_dataframe(stage(spark, docs_df, empty_corpus_dir))
    expected = map(as_bytes, reference_token_ids(jobs.PACKING_VOCABULARY, unique_texts))
    token_bytes_by_doc = {}
    for doc_id, _, ids in collect_sorted_tuples(docs_df, "doc_id", "start", "ids"):
        token_bytes_by_doc[doc_id] = token_bytes_by_doc.get(doc_id, b"") + ids
    assert token_bytes_by_doc == dict(enumerate(expected))


def test_executor_loss_does_not_change_output(spark, sample_dir, outputs):
    with losing_executors(spark, every_seconds=2.5):
        assert_same_rows(corpus_pipeline.run(spark, sample_dir), outputs[4])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_columns_of_edge_case_rows(
    spark, odd_docs, empty_corpus_dir, name, stage
):
    rows = collect_dicts(odd_docs)
    assert_same_rows(
        stage(spark, odd_docs, empty_corpus_dir),
        rows[:-1] if name == "near_dedup" else rows,
    )


def test_empty_corpus_returns_empty_results(spark, empty_corpus_dir):
    module_functions = [
        job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    ]
    entry_points = [
        corpus_pipeline.run,
        *[job for job in module_functions if not job.__name__.startswith("_")],
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda run: collect_dicts(run(spark, empty_corpus_dir)), entry_points
            )
        ) == [[]] * len(entry_points)
