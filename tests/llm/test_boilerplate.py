"""Tests for per-host boilerplate line removal, using synthetic sites."""

from random import Random

import pytest

from lakegrade.llm import near_duplicates
from lakegrade.llm.boilerplate import drop_boilerplate, extract_host
from lakegrade.llm.jobs import texts_without_boilerplate
from lakegrade.llm.statements import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    run_corpus_sql,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
    values,
)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_line_frequency_is_computed_per_host(spark, max_broadcast_bytes):
    pages = [
        ("small", "Menu\n\none\nhalf\n Menu\r", "\none\nhalf"),
        ("small", "two\n\nhalf\nMenu", "two\n\nhalf"),
        ("small", "Menu", ""),
        ("small", "menu\n\nown\nown\nown", "menu\n\nown\nown\nown"),
        *[("large", f"Menu\n{i}", f"Menu\n{i}") for i in range(3)],
        *[("large", f"{i}", f"{i}") for i in range(4, 8)],
        *[("copies", "same\npage", "same\npage")] * 5,
        *[(None, f"Foot\n{i}", f"{i}") for i in range(2)],
        (None, None, None),
    ]
    docs_df = documents(
        spark, [{"source": source, "text": text} for source, text, _ in pages]
    )
    cleaned_df = drop_boilerplate(
        docs_df, max_ratio=0.5, min_pages=2, max_broadcast_bytes=max_broadcast_bytes
    )
    assert values(cleaned_df, "text", by="doc_id") == [
        expected for _, _, expected in pages
    ]
    assert values(cleaned_df, "lines_dropped", by="doc_id")[:4] == [2, 1, 1, 0]


def test_removes_footer_but_preserves_body_of_near_duplicates(spark):
    rng = Random(1)
    original = "\n".join(generate_text(rng, 40) for _ in range(10))
    bodies = [
        original,
        *[replace_random_words(rng, original, 1) for _ in range(5)],
        generate_text(rng, 50),
        generate_text(rng, 50),
    ]
    docs_df = documents(
        spark,
        [
            {"doc_id": None, "source": "site", "text": f"{body}\nFoot"}
            for body in bodies
        ],
    )
    assert_same_rows(
        drop_boilerplate(docs_df).select("text"), [{"text": body} for body in bodies]
    )


def test_fetches_duplicate_text_once_for_comparison(spark, monkeypatch):
    fetched_counts = []
    original_join = near_duplicates.joined_by_id

    def spy_join(texts_df, ids_df):
        fetched_counts.append(original_join(texts_df, ids_df).count())
        return original_join(texts_df, ids_df)

    monkeypatch.setattr(near_duplicates, "joined_by_id", spy_join)
    rng = Random(2)
    original = generate_text(rng, 300)
    cleaned_df = drop_boilerplate(
        documents(spark, [*[original] * 200, replace_random_words(rng, original, 1)])
    )
    assert collect_sorted_tuples(cleaned_df, "lines_dropped") == [
        (0,)
    ] * 201 and fetched_counts == [2]


def test_counts_duplicate_blank_pages_once_and_ignores_surrounding_whitespace(spark):
    menus = [" Menu", "\tMenu", "\rMenu", "Menu ", "Menu\t", "Menu\r"]
    texts = [*[f"{menu}\n{i}" for i, menu in enumerate(menus)], *[None, "", " \n"] * 4]
    cleaned_df = drop_boilerplate(documents(spark, texts), max_ratio=0.7)
    assert values(cleaned_df, "text", by="doc_id") == [*"012345", *texts[6:]]


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "http://www.Site.example/a",
        "https://site.example:8080/b?c",
        "https://site.example",
        "not an address",
    ]
    docs_df = documents(
        spark, [{"source": url, "text": f"Home\n{url}"} for url in urls]
    )
    assert values(
        drop_boilerplate(docs_df, extract_host("source")), "lines_dropped", by="doc_id"
    ) == [1, 1, 1, 0]


def test_edge_case_rows_pass_through_unchanged(odd_docs):
    assert_same_rows(
        drop_boilerplate(odd_docs),
        [row | {"lines_dropped": 0} for row in collect_dicts(odd_docs)],
    )


def test_handles_page_with_many_lines(spark):
    long_page = "\n".join(f"line {i}\nMenu" for i in range(100_000))
    cleaned_df = drop_boilerplate(documents(spark, [long_page, "Menu\na", "Menu\nb"]))
    assert collect_sorted_tuples(cleaned_df, "lines_dropped") == [
        (1,),
        (1,),
        (100_000,),
    ]


def test_job_matches_reference_sql_without_shuffling_text(spark, samples):
    result_df = texts_without_boilerplate(spark, str(samples / "sf0.01"))
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        run_corpus_sql(str(samples / "sf0.01"), TEXTS_WITHOUT_BOILERPLATE_SQL),
    )
