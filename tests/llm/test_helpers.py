"""Tests for shared operator helpers: word hashing, array reduction and row selection by ID."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegrade.llm import selection
from lakegrade.llm.arrays import chunk_slices
from lakegrade.llm.reduction import reduce_arrays
from lakegrade.llm.texts import SPLIT_AT_WHITE_SPACE, word_hashes
from tests.support import collect_sorted_tuples


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \n\0é", "abcdefgh", "hgfedcba"])).map("".join),
        min_size=1,
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    hashes, lengths, offsets = word_hashes(
        pa.array(["skipped", *texts])[1:], SPLIT_AT_WHITE_SPACE
    )
    tokenized = [text.encode().lower().split() for text in texts]
    words = [word for tokens in tokenized for word in tokens]
    assert (np.diff(offsets).tolist(), lengths.tolist()) == (
        list(map(len, tokenized)),
        list(map(len, words)),
    )
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_chunks_respect_size_limit_except_for_single_oversized_list():
    assert list(chunk_slices(np.array([2, 3, 0, 9, 4, 4]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_reduce_arrays_combines_all_partitions(spark):
    def accumulate_counts(acc, batch):
        np.add.at(acc, (batch["id"].to_numpy() % 3, batch["id"].to_numpy() % 7000), 1)

    assert (
        reduce_arrays(
            spark.range(42_000, numPartitions=9), accumulate_counts, (3, 7000)
        )
        == 2
    ).all()
    assert not reduce_arrays(spark.range(0), accumulate_counts, (3, 7000)).any()


@pytest.mark.parametrize("words", [1, 2**20])
def test_saturated_bitmap_does_not_drop_rows(spark, words, monkeypatch):
    monkeypatch.setattr(selection, "BITMAP_WORDS", words)
    docs_df = spark.range(1000).selectExpr("nullif(id, 1) AS doc_id")
    ids_df = spark.range(0, 2000, 2).toDF("doc_id")
    assert collect_sorted_tuples(selection.joined_by_id(docs_df, ids_df)) == [
        (i,) for i in range(0, 1000, 2)
    ]
    assert collect_sorted_tuples(selection.exclude_doc_ids(docs_df, ids_df)) == [
        (None,),
        *[(i,) for i in range(3, 1000, 2)],
    ]
