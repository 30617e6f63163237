"""Tests for encoding, packing and compressed token shards, using the reference tokenizer and round trips."""

import json
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegrade.llm import tokenizing
from lakegrade.llm.jobs import (
    PACKING_VOCABULARY,
    STORAGE_VOCABULARY,
    packing_layout,
    stored_token_ids,
)
from lakegrade.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack,
)
from lakegrade.llm.pair_grammar import Grammar, compress
from lakegrade.llm.token_shards import read_token_shards, write_token_shards
from lakegrade.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_token_ids,
)
from tests.support import collect_dicts, collect_sorted_tuples

# Fragments that a tokenizer may treat specially next to a split boundary.
TEXT_FRAGMENTS = [
    *"     \n\n\t\r\x0b\x1c\x85\xa0 ᠎   　\0\x7f",
    *".,.,!?#%'\"()<|>0019²٣aAbzéÀàßİΣ̸́漢😀",
    *[
        "'s",
        "'LL",
        "the",
        "The",
        "word",
        "extraordinarily" * 2,
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STORAGE_VOCABULARY])
@pytest.mark.parametrize("crowded", [False, True])
def test_cached_encoding_matches_reference_tokenizer(vocabulary, crowded, monkeypatch):
    if crowded:
        monkeypatch.setattr(tokenizing, "_SLOT_BITS", 4)
        monkeypatch.setattr(tokenizing, "_POOL_IDS", 9000)
    rng = Random(1)
    encoder = Encoder(Path(resolve_vocabulary_path(vocabulary)).read_text())
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(8000)
    ]
    actual = [
        ids
        for start in range(0, len(texts), 200)
        for ids in encode_texts(encoder, texts[start : start + 200])
    ]
    assert actual == reference_token_ids(vocabulary, texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_vocabulary_path(PACKING_VOCABULARY)).read_text()
    )
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert encode_texts(
        Encoder(json.dumps(tokenizer_config)), ["a b", ""]
    ) == reference_token_ids(PACKING_VOCABULARY, ["c", ""])


@settings(max_examples=200)
@given(st.lists(st.integers(1, 10)))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_packing_layout_covers_each_token_once_with_little_padding(
    spark, sample_dir, sample_texts
):
    expected = dict(
        zip(
            sample_texts, reference_token_ids(PACKING_VOCABULARY, sample_texts.values())
        )
    )
    chunks = collect_dicts(packing_layout(spark, sample_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = expected[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_lengths[chunk["doc_id"]],
            len(ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            as_bytes(ids[chunk["start"] :][: chunk["length"]])
        )
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.99 * 2048
    )


def test_packs_edge_case_rows_into_padded_sequences(odd_docs):
    packed_df = pack(
        tokenize_and_chunk(odd_docs, resolve_vocabulary_path(PACKING_VOCABULARY), 512),
        groups=3,
        capacity=512,
    )
    actual = []
    for row in collect_dicts(assemble_sequences(packed_df, 512, pad_id=70_000)):
        *chunks, padding = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])
        )
        assert len(row["ids"]) == 4 * 512 and (padding == 70_000).all()
        actual += [chunk.tolist() for chunk in chunks]
    reference_ids = reference_token_ids(
        PACKING_VOCABULARY, [row["text"] for row in make_edge_case_rows()]
    )
    assert sorted(actual) == sorted(
        ids[start : start + 512]
        for ids in reference_ids
        for start in range(0, len(ids), 512)
    )
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([11], 10)


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 7, 90_000]), min_size=1), st.integers(1, 30)
        ),
        min_size=1,
    )
)
def test_grammar_round_trips_any_token_range(runs):
    ids = np.array(
        [token_id for pattern, repeats in runs for token_id in pattern * repeats], "<u4"
    )
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    for start, end in (
        (0, None),
        (len(ids) // 3, len(ids) // 2),
        (len(ids) - 1, len(ids) + 5),
    ):
        assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_most_frequent_pair_is_first_rule_and_repeats_are_compressed():
    grammar = compress(np.array([3, 4, 9, 3, 4, 8] * 4000, "<u4"))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [3, 4]
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 60


def test_grammar_supports_alphabet_exceeding_16_bits():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 5, 6], 50)]).astype("<u4")
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) and (grammar.expand() == ids).all()


def test_shards_store_all_token_ids_in_order_and_are_compressed(
    spark, sample_dir, sample_texts, tmp_path
):
    reference_ids = reference_token_ids(STORAGE_VOCABULARY, sample_texts.values())
    offsets = list(accumulate(map(len, reference_ids), initial=0))
    expected = [
        (*row[:2], len(row[2]), zlib.crc32(as_bytes(row[2])))
        for row in zip(sample_texts, offsets, reference_ids)
    ]
    assert (
        collect_sorted_tuples(stored_token_ids(spark, sample_dir, output=str(tmp_path)))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.5 * offsets[-1]
    )


def test_stores_edge_case_rows_in_doc_id_order(spark, odd_docs, tmp_path):
    write_token_shards(
        odd_docs,
        str(tmp_path),
        resolve_vocabulary_path(STORAGE_VOCABULARY),
        shard_tokens=50,
    )
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["text"] or ""),
    )
    reference_ids = reference_token_ids(
        STORAGE_VOCABULARY, [row["text"] for row in rows]
    )
    expected = list(
        zip(
            accumulate(map(len, reference_ids), initial=0),
            [row["doc_id"] for row in rows],
            map(as_bytes, reference_ids),
        )
    )
    assert (
        collect_sorted_tuples(
            read_token_shards(spark, str(tmp_path)), "start", "doc_id", "ids"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_token_shards(spark, str(tmp_path), (-1, 1)), "start", "doc_id", "ids"
        )
        == expected[3:6]
    )


def test_reads_doc_id_range_across_partitions(spark, tmp_path):
    rng, session = Random(2), spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(400)]
    docs_df = documents(session, texts).repartition(3)
    write_token_shards(
        docs_df,
        str(tmp_path),
        resolve_vocabulary_path(STORAGE_VOCABULARY),
        shard_tokens=900,
    )
    reference_ids = reference_token_ids(STORAGE_VOCABULARY, texts)
    expected = list(
        zip(
            range(400),
            accumulate(map(len, reference_ids), initial=0),
            map(len, reference_ids),
            map(as_bytes, reference_ids),
        )
    )
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 1
    assert (
        collect_sorted_tuples(read_token_shards(spark, str(tmp_path), (137, 311)))
        == expected[137:312]
    )
