"""Split documents into chunks for embedding and citation, on paragraph boundaries where possible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    flatten,
    format_string,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from lakegrade.functions.text import strip


@dataclass(frozen=True)
class Chunker:
    """Packs whole paragraphs into chunks of at most `size` characters.

    Longer paragraphs are split into sliding windows that overlap by `overlap` characters. Paragraphs are delimited by
    `separator` and stripped of surrounding whitespace.
    """

    size: int = 600
    overlap: int = 100
    separator: str = "\n\n"

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap must be at least 0 and below the size {self.size}, not {self.overlap}"
            )
        if not self.separator:
            raise ValueError("the separator must not be empty")

    def chunk(self, documents: DataFrame) -> DataFrame:
        """Explode (`source`, `text`) into one row per chunk: `id`, `source`, `chunk_index`, `total_chunks`, `text`."""
        split_df = documents.select("source", self.split(col("text")).alias("chunks"))
        sized_df = split_df.withColumn("total_chunks", F.size("chunks"))
        # With a non-outer explode, the optimizer adds an empty-array filter that evaluates the split two more times.
        exploded = sized_df.select(
            "source",
            "total_chunks",
            posexplode_outer("chunks").alias("chunk_index", "text"),
        )
        chunk_id = format_string(
            "%s__chunk_%03d", regexp_replace("source", r"\.md\z", ""), "chunk_index"
        )
        chunks = exploded.filter(isnotnull("text"))
        return chunks.select(
            chunk_id.alias("id"), "source", "chunk_index", "total_chunks", "text"
        )

    def split(self, text: Column) -> Column:
        """Split a text into an array of chunks in linear time.

        After paragraphs are stripped and rejoined, a greedy regex does the packing: it matches the longest span that
        fits and ends on a paragraph boundary, falling back to a single oversized paragraph.
        """
        separator_pattern = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.separator
        )
        paragraphs = array_remove(
            transform(F.split(text, separator_pattern), strip), ""
        )
        chunk_pattern = (
            rf"({_build_greedy_pattern(self.size)}|.+?)(?:{separator_pattern}|\z)"
        )
        chunks = _extract_all_matches(
            array_join(paragraphs, self.separator), chunk_pattern
        )
        window = rf"(?=(.{{1,{self.size}}}+)).{{1,{self.size - self.overlap}}}+"

        def split_oversized(chunk: Column) -> Column:
            return when(length(chunk) <= self.size, array(chunk)).otherwise(
                _extract_all_matches(chunk, window)
            )

        return flatten(transform(chunks, split_oversized))


def _build_greedy_pattern(size: int, block_size: int = 1000) -> str:
    """Build a regex equivalent to `.{1,size}`. Long spans match in blocks, as Java may use a stack frame per char."""
    blocks, remainder = divmod(size - 1, block_size)
    if not blocks:
        return f".{{1,{size}}}"
    return f".{{{blocks * block_size}}}+.{{1,{remainder + 1}}}|(?:.{{{block_size}}}+){{0,{blocks - 1}}}.{{1,{block_size}}}"


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 1)
