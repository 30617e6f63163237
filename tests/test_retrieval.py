"""Tests for chunking, embedding, index persistence and vector search."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from lakegrade.operators.chunking import Chunker
from lakegrade.operators.embedding import (
    TokenVectorEncoder,
    make_sentence_encoder,
    fit_tf_idf_encoder,
)
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.vector_index import build_vector_index
from lakegrade.operators.vector_search import APPROXIMATE, find_nearest_neighbours
from lakegrade.plans import assistant
from lakegrade.plans.inputs import load_word_encoder
from lakegrade.sources.search_index import ChunkIndex, load_or_build_vector_index
from lakegrade.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_dicts,
    get_expected_rows,
    collect_sorted_tuples,
    values,
)


def documents(spark, **texts):
    return create_literal_df(
        spark,
        [(f"{name}.md", text) for name, text in texts.items()],
        "source string, text string",
    )


def chunk_text(spark, text, **options):
    return values(
        Chunker(**options).chunk(documents(spark, a=text)), "text", by="chunk_index"
    )


@pytest.mark.parametrize(
    ("paragraphs", "lengths"),
    [
        ([299, 299], [600]),
        ([300, 299], [300, 299]),
        ([5, 1050, 5], [5, 600, 550, 50, 5]),
        ([600, 1], [600, 1]),
        ([0], []),
    ],
)
def test_chunk_lengths(spark, paragraphs, lengths):
    assert (
        list(
            map(
                len,
                chunk_text(spark, " \n\n".join("😀" * length for length in paragraphs)),
            )
        )
        == lengths
    )


@given(
    st.lists(
        st.text("ab. ", min_size=1, max_size=9).map(str.strip).filter(bool), min_size=5
    )
)
def test_paragraph_packing_is_greedy_and_lossless(spark, paragraphs):
    chunks = chunk_text(spark, " | ".join(paragraphs), size=9, overlap=0, separator="|")
    assert "|".join(chunks).split("|") == paragraphs
    assert all(
        len(chunk) <= 9 < len(chunk) + 1 + len(next_chunk.split("|")[0])
        for chunk, next_chunk in zip(chunks, chunks[1:])
    )


def test_long_document_is_chunked_without_truncation(spark):
    chunks_df = Chunker().chunk(documents(spark, long="a😀" * 500_000 + "\n\nend"))
    assert chunks_df.count() == 2001
    assert collect_sorted_tuples(
        chunks_df.filter("text = 'end'"), "id", "total_chunks"
    ) == [("long__chunk_2000", 2001)]


@pytest.mark.parametrize("size", [1000, 1001, 2000, 50_000])
def test_large_chunks_fill_to_exact_size_limit(spark, size):
    lengths = [size - 3, 1, size - 2, 1, 7, size + 1]
    text = "\n\n".join(("a😀" * size)[:length] for length in lengths)
    assert list(map(len, chunk_text(spark, text, size=size))) == [
        size,
        size - 2,
        10,
        size,
        101,
    ]


@pytest.mark.parametrize(
    "options", [{"overlap": -1}, {"overlap": 600}, {"size": 0}, {"separator": ""}]
)
def test_chunker_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Chunker(**options)


def test_vocabulary_over_broadcast_limit_produces_same_embeddings(spark, data_dir):
    encoder = TokenVectorEncoder(
        read_table(spark, data_dir, "token_vectors"), max_broadcast_tokens=1
    )
    embedded_df = encoder(read_table(spark, data_dir, "questions"), "question")
    assert_same_rows(
        embedded_df.select("question_id", "n_tokens", "embedding"),
        get_expected_rows(data_dir, "embed_questions"),
    )


def make_counting_model_class():
    class CountingModel:
        def encode(self, texts):
            return np.array([[len(text), len(texts)] for text in texts])

    return CountingModel


def test_sentence_model_receives_batched_texts(spark):
    texts_df = create_literal_df(
        spark, enumerate(["a", None, "bb", " \n", "ccc"]), "row_id int, text string"
    ).coalesce(1)
    embedded_df = make_sentence_encoder(make_counting_model_class(), batch_size=2)(
        texts_df, "text"
    )
    assert values(embedded_df, "embedding") == [[1, 2], None, [2, 2], None, [3, 1]]


def test_sentence_model_embeds_all_chunks_and_questions(spark, awkward_dir):
    texts = {
        ("chunk", row["id"]): row["text"]
        for row in get_expected_rows(awkward_dir, "indexed_chunks")
    }
    for row in collect_dicts(read_table(spark, awkward_dir, "questions")):
        texts["question", str(row["question_id"])] = row["question"]
    rows = collect_sorted_tuples(
        assistant.embed_with_sentence_model(
            spark, awkward_dir, make_counting_model_class()
        )
    )
    expected = [(key, len(texts[key] or "") or None) for key in sorted(texts)]
    assert [(row[:2], row[2] and row[2][0]) for row in rows] == expected


def test_tf_idf_weights_rare_terms_higher(spark):
    texts = ["common rare", "common", "RARE!", *["common other"] * 20, "42", None]
    texts_df = create_literal_df(spark, enumerate(texts), "row_id int, text string")
    mixed_vec, common_vec, rare_vec, *_, digits_vec, null_vec = values(
        fit_tf_idf_encoder(texts_df, "text")(texts_df, "text"), "embedding"
    )
    assert (
        np.linalg.norm(mixed_vec) == pytest.approx(1)
        and np.dot(mixed_vec, rare_vec) > 5 * np.dot(mixed_vec, common_vec) > 0
    )
    assert digits_vec is None and null_vec is None


def test_all_markdown_files_are_indexed_with_custom_encoder(spark, empty_dir, tmp_path):
    file_names = [".md", ".notes #1.md", "_index.md", "plain%20.md"]
    for name in file_names:
        (tmp_path / name).write_bytes(b"a" * 400 + b"\r\n\r" + b"b" * 300)
    encoder = make_sentence_encoder(make_counting_model_class(), batch_size=1)
    chunks_df = assistant.index_knowledge_base(
        spark, empty_dir, folder=str(tmp_path), encoder=encoder
    )
    assert collect_sorted_tuples(chunks_df, "source", "embedding") == [
        (name, [length, 1]) for name in file_names for length in (300, 400)
    ]


def test_chunk_index_build_and_rebuild_lifecycle(spark, awkward_dir, tmp_path):
    docs_dir = tmp_path / "notes"
    no_docs_dir = tmp_path / "empty"
    for path in (docs_dir, no_docs_dir):
        path.mkdir()
        (path / "skipped.txt").write_text("alpha")
    (docs_dir / "my notes.v1.md").write_bytes("alpha\r\nbéta".encode())
    (docs_dir / "blank.md").write_text("")
    index = ChunkIndex(
        spark, f"{tmp_path}/index", load_word_encoder(spark, awkward_dir)
    )

    initial_rows = [("my notes.v1__chunk_000", "alpha\nbéta", [1.0, 2.0, 1.0])]
    assert (
        collect_sorted_tuples(
            index.ensure_built(str(docs_dir)), "id", "text", "embedding"
        )
        == initial_rows
    )
    index.ensure_built(documents(spark, newer="gamma"))
    index.rebuild(str(no_docs_dir))
    assert (
        collect_sorted_tuples(index.read(), "id", "text", "embedding") == initial_rows
    )
    index.rebuild(documents(spark, newer="nothing known"))
    assert collect_sorted_tuples(index.read(), "id", "embedding") == [
        ("newer__chunk_000", None)
    ]


def test_refresh_embeds_only_new_or_changed_text(spark, tmp_path):
    def make_index(embedding_value):
        def constant_encoder(df, text_col):
            return df.withColumn("embedding", array(lit(embedding_value).cast("float")))

        return ChunkIndex(
            spark, str(tmp_path), constant_encoder, Chunker(size=4, overlap=0)
        )

    make_index(1).rebuild(
        documents(spark, same="x", grown="one", edited="old", gone="x")
    )
    updated_docs_df = documents(spark, same="x", grown="one\n\ntwo", edited="new")
    index = make_index(2)
    result_df = index.refresh(updated_docs_df).join(index.read(), "id", "left")
    assert collect_sorted_tuples(
        result_df, "id", "action", "total_chunks", "embedding"
    ) == [
        ("edited__chunk_000", "update", 1, [2.0]),
        ("gone__chunk_000", "delete", None, None),
        ("grown__chunk_000", "update", 2, [1.0]),
        ("grown__chunk_001", "insert", 2, [2.0]),
        ("same__chunk_000", "keep", 1, [1.0]),
    ]
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        collect_sorted_tuples(index.refresh(updated_docs_df), "action")
        == [("keep",)] * 4
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def generate_clustered_vectors(rng, count, dim=16):
    centroids = np.random.default_rng(0).normal(size=(12, dim))
    return np.round(
        4
        * (
            centroids[rng.integers(12, size=count)]
            + 0.3 * rng.normal(size=(count, dim))
        )
    )


def make_vector_dfs(spark, queries, vectors):
    ids = [f"{i:04}" for i in range(len(vectors))]
    return (
        create_literal_df(
            spark,
            enumerate(queries.tolist()),
            "question_id bigint, embedding array<float>",
        ),
        create_literal_df(
            spark, zip(ids, vectors.tolist()), "id string, embedding array<float>"
        ),
    )


def cosine_similarities(queries, vectors):
    return (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )


@pytest.mark.parametrize(("size", "k"), [(600, 4), (600, 70), (3, 4), (1, 4)])
def test_exact_search_with_small_tiles_matches_brute_force(spark, size, k):
    rng = np.random.default_rng(1)
    vectors = generate_clustered_vectors(rng, size)
    queries = np.vstack(
        [generate_clustered_vectors(rng, 60), rng.integers(1, 9, (20, 16))]
    )
    vectors[::3], queries[::3] = vectors[0], vectors[0]
    queries_df, vectors_df = make_vector_dfs(spark, queries, vectors)

    hits_df = find_nearest_neighbours(
        queries_df, build_vector_index(vectors_df), k, tile_side=16
    )
    top_k = np.argsort(
        -cosine_similarities(queries, vectors).round(9), axis=1, kind="stable"
    )[:, :k]
    expected = [
        (question_id, rank + 1, f"{vector_id:04}")
        for (question_id, rank), vector_id in np.ndenumerate(top_k)
    ]
    assert collect_sorted_tuples(hits_df, "question_id", "hit_rank", "id") == expected


@pytest.mark.parametrize("width", [16, 64])
def test_persisted_vector_index_meets_recall_target_probing_few_cells(
    spark, tmp_path, width
):
    rng = np.random.default_rng(2)
    vectors = generate_clustered_vectors(rng, 2000, width)
    queries = generate_clustered_vectors(rng, 200, width)
    queries_df, vectors_df = make_vector_dfs(spark, queries, vectors)
    load_or_build_vector_index(vectors_df, "first", str(tmp_path))

    reloaded_index = load_or_build_vector_index(
        vectors_df.limit(0), "first", str(tmp_path)
    )
    hits = collect_sorted_tuples(
        find_nearest_neighbours(queries_df, reloaded_index, 4, APPROXIMATE),
        "question_id",
        "cosine",
    )
    kth_similarities = np.sort(cosine_similarities(queries, vectors), axis=1)[:, -4]
    assert len(hits) == 800
    assert (
        np.mean(
            [
                cosine >= kth_similarities[question_id] - 1e-6
                for question_id, cosine in hits
            ]
        )
        >= 0.9
    )
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    assert (
        reloaded_index.cells.that_may_reach(
            unit_queries, kth_similarities, APPROXIMATE
        ).mean()
        < 0.25
    )


def test_vector_index_is_rebuilt_only_when_chunk_index_changes(
    spark, awkward_dir, tmp_path
):
    assistant.search_chunks_approx(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    expected_top_two = [
        row
        for row in get_expected_rows(awkward_dir, "search_chunks")
        if row["hit_rank"] <= 2
    ]
    assert_same_rows(
        assistant.search_chunks(spark, awkward_dir, str(tmp_path), k=2),
        expected_top_two,
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    ChunkIndex(spark, str(tmp_path), load_word_encoder(spark, awkward_dir)).refresh(
        documents(spark, only="gamma")
    )
    hits_df = assistant.search_chunks_approx(spark, awkward_dir, str(tmp_path))
    assert set(collect_sorted_tuples(hits_df, "hit_rank", "chunk_id")) == {
        (1, "only__chunk_000")
    }


def test_duplicate_vectors_are_indexed_once_but_returned_as_separate_hits(spark):
    queries_df, vectors_df = make_vector_dfs(
        spark, np.array([[1.0, 2.0]]), np.ones((900, 2))
    )
    index = build_vector_index(vectors_df)
    assert (index.members.count(), index.copies.count()) == (1, 899)
    assert collect_sorted_tuples(
        find_nearest_neighbours(queries_df, index, 4), "id"
    ) == [("0000",), ("0001",), ("0002",), ("0003",)]


def test_approximate_search_meets_recall_target(spark, data_dir):
    chunk_vectors = {
        row["id"]: row["embedding"]
        for row in get_expected_rows(data_dir, "index_knowledge_base")
    }
    question_vectors = {
        row["question_id"]: row["embedding"]
        for row in get_expected_rows(data_dir, "embed_questions")
    }

    def validate_and_group_hits(rows):
        hits_by_question = defaultdict(list)
        for row in sorted(rows, key=lambda row: row["hit_rank"]):
            cosine = cosine_similarities(
                np.array([question_vectors[row["question_id"]]]),
                np.array([chunk_vectors[row["chunk_id"]]]),
            ).item()
            assert abs(cosine - row["score"]) <= 0.001
            hits_by_question[row["question_id"]].append((cosine, row["chunk_id"]))
        return hits_by_question

    exact = validate_and_group_hits(get_expected_rows(data_dir, "search_chunks"))
    approximate = validate_and_group_hits(
        collect_dicts(assistant.search_chunks_approx(spark, data_dir))
    )
    assert {key: len(set(hits)) for key, hits in approximate.items()} == {
        key: len(hits) for key, hits in exact.items()
    }
    assert all(
        a[0] >= b[0] - 1e-9
        for hits in approximate.values()
        for a, b in zip(hits, hits[1:])
    )
    assert (
        np.mean(
            [
                hit[0] >= exact[key][-1][0] - 1e-6
                for key, hits in approximate.items()
                for hit in hits
            ]
        )
        >= 0.9
    )
