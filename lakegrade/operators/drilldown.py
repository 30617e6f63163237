"""Filter the results of a quality run by the entity, status and domain mentioned in each question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from lakegrade.functions.text import map_first_keyword, lower_or_empty
from lakegrade.operators.frames import broadcast_if_small, collect_small_table
from lakegrade.operators.skew import top_n_per_group, join_null_safe

# Keywords that indicate a question about the whole run, in which case no filters are applied.
AGGREGATE_KEYWORDS = (
    "rate",
    "taux",
    "pourcentage",
    "%",
    "ratio",
    "global",
    "total",
    "combien",
    "comparer",
    "compare",
)

# (keyword, filter value) pairs in priority order.
STATUS_KEYWORDS = (("fail", "FAIL"), ("warn", "WARN"))
DOMAIN_KEYWORDS = (
    ("customer", "customer"),
    ("claims", "claims"),
    ("policies", "policies"),
    ("underwriting", "policies"),
)


def drill_down(
    questions: DataFrame,
    run_results: DataFrame,
    entities: DataFrame,
    preview_rows: int = 15,
) -> DataFrame:
    """Add each question's three filters, the number of matching results, and a `preview` of the first matches.

    There are only a dozen filter combinations per entity, so each is computed once and joined to the questions.
    """
    entity_rows = sorted(
        collect_small_table(entities.select("list_order", "entity"), "entities")
    )
    keywords_by_column = {
        "entity": [(name, name) for _, name in entity_rows],
        "status": STATUS_KEYWORDS,
        "domain": DOMAIN_KEYWORDS,
    }
    filter_cols = [f"{column}_filter" for column in keywords_by_column]

    text = col("_text")
    should_filter = map_first_keyword(
        text, zip(AGGREGATE_KEYWORDS, AGGREGATE_KEYWORDS)
    ).isNull()
    parsed_questions = (
        questions.withColumn("_text", lower_or_empty(col("question")))
        .withColumn("_text", when(should_filter, text))
        .withColumns(
            {
                f"{column}_filter": map_first_keyword(text, keywords)
                for column, keywords in keywords_by_column.items()
            }
        )
    )

    # Each result matches up to eight filter combinations: every filter either equals the row's value or is null.
    matches = run_results.select(
        "executed_at", "entity", "domain", "check_name", "status"
    )
    for column, keywords in keywords_by_column.items():
        no_filter = lit(None).cast("string")
        value = col(column)
        filter_values = when(
            value.isin([filter_value for _, filter_value in keywords]),
            array(no_filter, value),
        ).otherwise(array(no_filter))
        matches = matches.withColumn(f"{column}_filter", explode(filter_values))
    preview_line = concat_ws("/", "entity", "domain", "check_name", "status").alias(
        "line"
    )
    previews = (
        top_n_per_group(
            matches,
            filter_cols,
            ["executed_at", "entity", "domain", "check_name", "status"],
            preview_rows,
        )
        .groupBy(*filter_cols)
        .agg(
            sort_array(collect_list(struct("_place", preview_line)))["line"].alias(
                "preview"
            )
        )
    )
    summaries = join_null_safe(
        matches.groupBy(*filter_cols).agg(count("*").alias("n_matches")),
        previews,
        filter_cols,
    )

    joined = join_null_safe(
        parsed_questions.drop("_text"),
        broadcast_if_small(summaries),
        filter_cols,
        "left",
    )
    return joined.fillna({"n_matches": 0}).withColumn(
        "preview", coalesce("preview", array())
    )
