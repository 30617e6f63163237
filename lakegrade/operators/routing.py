"""Route each question to metric queries (`sql`), document retrieval (`rag`) or both (`hybrid`)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    lower,
    size,
    when,
)

from lakegrade.functions.text import map_first_keyword, lower_or_empty
from lakegrade.operators.frames import collect_small_table

Keywords = Mapping[str, Sequence[str]]

STRATEGIES = ("sql", "rag", "hybrid")

# Confidence for a hybrid match, no match and the LLM fallback. Single-list matches score the base plus a step per hit.
MIXED_HITS = 0.9
NO_HIT = 0.3
SECOND_OPINION = 0.85
SINGLE_LIST_BASE, SINGLE_LIST_STEP = 0.5, 0.15


def load_keywords(keywords_df: DataFrame) -> Keywords:
    """Load each strategy's keyword list from a `router_keywords` table. Duplicate keywords count as separate hits."""
    rows = collect_small_table(keywords_df, "router keywords")
    return {
        name: [row.keyword for row in rows if row.list_name == name]
        for name in STRATEGIES
    }


def classify(questions: DataFrame, keywords: Keywords) -> DataFrame:
    """Add each list's keyword hit count for `question`, and the resulting `strategy` and `confidence`."""
    keyword_arrays = {
        name: lit(list(keywords.get(name, ()))).cast("array<string>")
        for name in STRATEGIES
    }
    hits_df = questions.withColumn(
        "_text", lower_or_empty(col("question"))
    ).withColumns(
        {
            f"{name}_hits": size(F.filter(words, lambda w: col("_text").contains(w)))
            for name, words in keyword_arrays.items()
        }
    )
    sql_hits = col("sql_hits")
    rag_hits = col("rag_hits")
    is_hybrid = (col("hybrid_hits") > 0) | (sql_hits * rag_hits > 0)
    hit_score = least(
        F.round(SINGLE_LIST_BASE + SINGLE_LIST_STEP * (sql_hits + rag_hits), 2),
        lit(1.0),
    )
    return hits_df.drop("_text").withColumns(
        {
            "strategy": when(is_hybrid, "hybrid")
            .when(sql_hits > 0, "sql")
            .otherwise("rag"),
            "confidence": when(is_hybrid, MIXED_HITS)
            .when(sql_hits + rag_hits > 0, hit_score)
            .otherwise(NO_HIT),
        }
    )


def parse_reply_strategy(reply: Column) -> Column:
    """Extract the strategy from an LLM's free-text reply, or null if none is mentioned."""
    return map_first_keyword(
        lower(reply), [(name, name) for name in ("hybrid", "sql", "rag")]
    )


def route(
    questions: DataFrame, keywords: Keywords, threshold: float = 0.5
) -> DataFrame:
    """Classify questions by keyword, falling back to `router_reply`, if any, when confidence is below `threshold`.

    Adds `strategy`, `confidence` and `method`, which records whether keywords or the LLM determined the route.
    """
    classified_df = classify(questions, keywords).drop(
        *[f"{name}_hits" for name in STRATEGIES]
    )
    use_llm = (col("confidence") < threshold) & isnotnull("router_reply")
    return classified_df.withColumns(
        {
            "strategy": coalesce(
                when(use_llm, parse_reply_strategy(col("router_reply"))), "strategy"
            ),
            "confidence": when(use_llm, SECOND_OPINION).otherwise(col("confidence")),
            "method": when(use_llm, "llm").otherwise("keywords"),
        }
    )
