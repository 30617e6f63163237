"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakegrade.llm.tables import SCHEMAS
from tests.support import make_df

_SYLLABLES = [
    onset + vowel
    for onset in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
_COMMON_WORDS = ["the", "the", "of", "and", "to", "in", "is", "a"]

# Names that collide with operators' output and temporary columns, plus some that need quoting in Spark.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "word",
        "bit",
        "maybe",
        "host",
        "lines",
        "found",
        "kept",
        "digest",
        "bucket",
        "before",
        "count",
        "shard",
    ),
    *(
        "slot",
        "spans",
        "score",
        "node",
        "sketch",
        "original",
        "document",
        "quality",
        "ids",
        "_salt",
        "a.b",
        "c d",
    ),
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random pseudowords mixed with common stop words."""
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with pseudowords."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def documents(spark: SparkSession, rows: list[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or row dicts. `doc_id` defaults to the zero-based row index."""
    records = [
        {"doc_id": i} | (row if isinstance(row, dict) else {"text": row})
        for i, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMAS["documents"], records)


def make_edge_case_rows() -> list[dict]:
    """Build rows covering null, empty, blank and very long texts, a very long word, null IDs and a duplicate row."""
    rng = Random(0)
    texts = [
        None,
        "",
        " \n\t",
        "😀",
        "x" * 70_000,
        generate_text(rng, 110_000),
        "\0 nul\r\nand\xa0more ",
    ]
    rows = [
        {"doc_id": i - 2, "text": text, "source": "odd", "lang": "xx"}
        for i, text in enumerate(texts)
    ]
    duplicate = {
        "doc_id": 2**62,
        "text": generate_text(rng, 40),
        "source": "odd",
        "n_chars": 1,
    }
    return [
        *rows,
        {"doc_id": None, "text": generate_text(rng, 30)},
        {"doc_id": None, "text": None},
        duplicate,
        duplicate,
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
