"""Build prompts for routed questions, including the quality metrics and retrieved passages needed to answer them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from lakegrade.concurrency import run_concurrently
from lakegrade.operators.drilldown import drill_down
from lakegrade.operators.scores import GRADES, compute_status_breakdown, latest_run
from lakegrade.workspace import checkpoint_dataframe

# Prompt template text, in French to match the assistant's answers.
DATA_HEADING = "=== DONNÉES DATA QUALITY ==="
PASSAGES_HEADING = "=== KNOWLEDGE BASE (RAG) ==="
QUESTION_HEADING = "=== QUESTION DE L'UTILISATEUR ==="
PASSAGE_FORMAT = "[Source: %s | Pertinence: %s]\n%s"
PASSAGE_SEPARATOR = "\n\n---\n\n"
NO_CONTEXT = "Aucun contexte n'a été trouvé pour cette question."

LOG_SOURCE = "quality_log"


def with_context(questions: DataFrame, passages: DataFrame) -> DataFrame:
    """Add non-null `context` (concatenated passages with citations), `sources` and `n_chunks` to each question."""
    cited = format_string(
        PASSAGE_FORMAT, "source", col("score").cast("string"), "text"
    ).alias("cited")
    contexts = passages.groupBy("question_id").agg(
        array_join(
            sort_array(collect_list(struct("hit_rank", cited)))["cited"],
            PASSAGE_SEPARATOR,
        ).alias("context"),
        sort_array(collect_set("source")).alias("sources"),
        count("*").cast("int").alias("n_chunks"),
    )
    joined_df = questions.join(contexts, "question_id", "left").fillna(
        {"context": "", "n_chunks": 0}
    )
    return joined_df.withColumn("sources", coalesce("sources", array()))


def compose_prompts(
    routed_df: DataFrame,
    quality_log: DataFrame,
    entities: DataFrame,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `n_matches`, `n_chunks`, `sources` and `prompt` to questions that have a `strategy`.

    Metrics cover the entire latest run, so a question about failures does not get a misleading pass rate of zero.
    Only questions that need documents are passed to `search`, which returns their passages.
    """
    run_df = checkpoint_dataframe(
        latest_run(quality_log).select(
            "run_id", "executed_at", "entity", "domain", "check_name", "status"
        )
    )
    drilldown_df, passages = run_concurrently(
        routed_df.sparkSession,
        lambda: drill_down(routed_df, run_df, entities),
        lambda: search(routed_df.filter(col("strategy") != "sql")),
    )
    context_df = with_context(drilldown_df, passages)

    detail = concat_ws(
        "\n", format_string("Contrôles concernés : %d", "n_matches"), "preview"
    )
    metrics = concat(
        lit(f"{DATA_HEADING}\n"),
        _format_run_metrics(run_df).scalar(),
        lit("\n"),
        detail,
    )
    sections_df = context_df.withColumns(
        {
            "_figures": when(col("strategy") != "rag", metrics),
            "_passages": when(
                col("context") != "", concat(lit(f"{PASSAGES_HEADING}\n"), "context")
            ),
        }
    )
    has_metrics = isnotnull("_figures")
    fallback = when(~has_metrics & isnull("_passages"), NO_CONTEXT)
    question = concat(lit(f"{QUESTION_HEADING}\n"), coalesce("question", lit("")))
    log_source = array_compact(array(when(has_metrics, LOG_SOURCE)))
    return sections_df.select(
        *routed_df.columns,
        when(has_metrics, col("n_matches")).alias("n_matches"),
        "n_chunks",
        sort_array(array_union("sources", log_source)).alias("sources"),
        concat_ws("\n\n", "_figures", "_passages", fallback, question).alias("prompt"),
    )


def _format_run_metrics(run_df: DataFrame) -> DataFrame:
    """Format run metrics as one string with an overall line and a line per entity, or null for an empty run."""
    grades = [
        format_string(
            f"{grade} %d (%s %%)",
            f"nb_{grade.lower()}",
            col(f"{grade.lower()}_pct").cast("string"),
        )
        for grade in GRADES
    ]
    label = coalesce(concat(lit("- "), "entity"), concat(lit("Run "), "run_id"))
    line = format_string(
        "%s : %d contrôles, %s", label, "total_checks", concat_ws(", ", *grades)
    ).alias("line")
    lines = sort_array(collect_list(struct("entity", line)))["line"]
    return compute_status_breakdown(run_df).agg(
        nullif(array_join(lines, "\n"), lit(""))
    )
