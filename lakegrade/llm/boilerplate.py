"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and license notices.

Line frequency is computed per host. A footer on all ten pages of a small site is removed, while a sentence that ten
pages of a large site happen to share is kept, as is a line that is boilerplate only on other hosts.

Null and empty texts are unchanged, and long texts are processed without truncation. The ratio threshold is exclusive.
Exact and near duplicates count as one page and are all kept. Rows with a null host are grouped as one host. Other
columns pass through, except `lines_dropped`, which is overwritten. Empty input produces an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from lakegrade.llm.near_duplicates import near_duplicate_groups
from lakegrade.llm.texts import null_to_empty
from lakegrade.operators.frames import MAX_BROADCAST_BYTES
from lakegrade.operators.skew import skew_safe_left_join, with_group_aggregates
from lakegrade.workspace import checkpoint_dataframe

MAX_RATIO = 0.01
MIN_PAGES = 3

_PADDING = " \t\r"
_BYTES_PER_HOST = 64


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without a leading `www.`. Return null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove boilerplate lines from `text` and add a `lines_dropped` count, keeping every row.

    A line is removed if it appears on more than `max_ratio` of its host's pages and on at least `min_pages` pages. The
    minimum is needed because every line has a high ratio on a tiny host. Lines are trimmed for comparison, and blank
    lines are always kept. Within a host, a near-duplicate group counts as one page with the union of its members'
    lines, so exact and near duplicates are left to deduplication instead of being mistaken for boilerplate. A page
    containing only boilerplate becomes empty.
    """
    boilerplate_df = checkpoint_dataframe(
        _boilerplate_by_host(docs, host, max_ratio, min_pages)
    )
    estimated_bytes = (
        boilerplate_df.agg(F.sum(_BYTES_PER_HOST + 8 * size("boilerplate"))).first()[0]
        or 0
    )
    pages_df = docs.select(
        struct("*").alias("row"), xxhash64(host).alias("host"), "doc_id"
    )
    if estimated_bytes <= max_broadcast_bytes:
        pages_df = pages_df.join(broadcast(boilerplate_df), "host", "left")
    else:
        pages_df = skew_safe_left_join(pages_df, boilerplate_df, "host", "doc_id")

    matched_hashes = array_intersect(
        transform("lines", _hash_line), coalesce("boilerplate", array())
    )
    split_df = pages_df.withColumn("lines", split("row.text", "\n"))
    # Explode a single-element array to stop Spark from recomputing the page's matched hashes for every line.
    split_df = split_df.select(
        "row", "lines", explode(array(matched_hashes)).alias("found")
    )
    content_lines = F.filter(
        "lines", lambda line: ~array_contains("found", _hash_line(line))
    )
    filtered_df = split_df.withColumn(
        "kept", when(array_size("found") > 0, content_lines).otherwise(col("lines"))
    )
    dropped_count = coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
        "long"
    )
    cleaned_row = (
        col("row")
        .withField("text", array_join("kept", "\n"))
        .withField("lines_dropped", dropped_count)
    )
    return filtered_df.select(cleaned_row.alias("row")).select("row.*")


def _hash_line(line: Column) -> Column:
    # Trimming a custom character set allocates eight times the line's size, so only trim lines that need it.
    needs_trim = reduce(
        or_,
        [
            predicate(char)
            for char in _PADDING
            for predicate in (line.startswith, line.endswith)
        ],
    )
    return xxhash64(when(needs_trim, btrim(line, lit(_PADDING))).otherwise(line))


def _boilerplate_by_host(
    docs: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate line hashes for each host.

    A host has fewer hashes than its average number of lines per page divided by `max_ratio`.
    """
    texts_df = docs.select(
        xxhash64(host).alias("host"), "doc_id", null_to_empty("text").alias("text")
    )
    # Use a composite key: IDs may be null or duplicated, and the text hash alone would skew all copies onto one task.
    texts_df = texts_df.withColumn("digest", xxhash64("text")).withColumn(
        "doc_id", xxhash64("digest", "doc_id")
    )
    has_no_words = col("n_shingles") == 0
    duplicates_df = (
        near_duplicate_groups(texts_df).filter(~col("kept") | has_no_words).distinct()
    )
    line_hashes = array_distinct(transform(split("text", "\n"), _hash_line))
    pages_df = (
        texts_df.select("host", "doc_id", "digest", line_hashes.alias("keys"))
        .distinct()
        .join(duplicates_df, "doc_id", "left")
    )
    # Texts without words never match as near duplicates, but identical ones still count as one page.
    page_id = (
        when(has_no_words, col("digest"))
        .otherwise(coalesce("component_id", "doc_id"))
        .alias("page")
    )
    # Add a sentinel blank line to every page so that its count equals the host's page count.
    blank_hash = _hash_line(lit(""))
    lines_df = pages_df.select(
        explode(array_union("keys", array(blank_hash))).alias("line"), page_id, "host"
    ).distinct()
    repeated_df = (
        lines_df.groupBy("line", "host").count().filter(col("count") >= min_pages)
    )
    line_stats_df = with_group_aggregates(
        checkpoint_dataframe(repeated_df), ["host"], "line", pages=F.max("count")
    )
    frequent_df = line_stats_df.filter(
        (col("count") / col("pages") > max_ratio) & (col("line") != blank_hash)
    )
    return frequent_df.groupBy("host").agg(collect_list("line").alias("boilerplate"))
