"""Batch inference over a DataFrame of prompts with a user-supplied LLM."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, when, xxhash64

from lakegrade.operators.routing import Keywords, classify
from lakegrade.operators.skew import apply_per_distinct_value, get_shuffle_partitions
from lakegrade.workspace import checkpoint_dataframe

# A ChatModel takes instructions and a message and returns a reply. A Connector creates a ChatModel inside a task.
ChatModel = Callable[[str, str], str]
Connector = Callable[[], ChatModel]

# DataFrame-level interface for jobs: takes questions, a message column name and instructions; adds `reply` and `error`.
Model = Callable[[DataFrame, str, str], DataFrame]

ANSWER_INSTRUCTIONS = (
    "You help data managers understand the quality of their group's data. Answer briefly and in French, from the "
    "figures and passages in the message alone. Name the entity and domain of each figure and the source of each "
    "passage that you use. If the message does not hold the answer, say so."
)
ROUTING_INSTRUCTIONS = (
    "Reply with one word: 'sql' if the question needs figures from the quality tables, 'rag' if it needs definitions "
    "or guidance from documents, 'hybrid' if it needs both."
)


def live_model(connect: Connector, threads_per_task: int = 4) -> Model:
    """Return a `Model` that calls the LLM from the executors using `connect`."""
    return lambda df, column, instructions: ask_model(
        df, column, "question_id", connect, instructions, threads_per_task
    )


def replay_model(calls: DataFrame) -> Model:
    """Return a `Model` that replays recorded calls (`question_id`, `reply`, `error`). Failed calls get a null reply."""
    error = coalesce("error", when(isnull("reply"), "no reply was recorded"))
    result_columns = {"reply": when(isnull("error"), col("reply")), "error": error}
    return lambda df, column, instructions: df.join(
        calls, "question_id", "left"
    ).withColumns(result_columns)


def ask_model(
    df: DataFrame,
    message_col: str,
    id_col: str,
    connect: Connector,
    instructions: str,
    threads_per_task: int = 4,
) -> DataFrame:
    """Call the model on `message_col` and add its `reply`, or the `error` if the call or connection fails.

    Each distinct message is sent once. Replies are checkpointed so that later actions don't repeat the calls.
    """

    @arrow_udf("reply string, error string")
    def chat_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            model, connection_error = connect(), None
        except Exception as error:
            model, connection_error = (
                None,
                f"no connection: {type(error).__name__}: {error}",
            )

        def call_model(text: str | None) -> tuple[str | None, str | None]:
            if connection_error:
                return None, connection_error
            try:
                reply = model(instructions, text or "")
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"
            return (
                (reply, None)
                if isinstance(reply, str)
                else (None, "the model returned no text")
            )

        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                results = list(pool.map(call_model, batch.to_pylist()))
                yield pa.array(
                    results, pa.struct([("reply", pa.string()), ("error", pa.string())])
                )

    def fetch_replies(messages: DataFrame) -> DataFrame:
        # Messages are small but slow to process, so fix the partition count to stop AQE from coalescing by size.
        repartitioned_df = messages.repartition(
            get_shuffle_partitions(messages), xxhash64(message_col)
        )
        return checkpoint_dataframe(
            repartitioned_df.withColumn("_outcome", chat_udf(message_col))
        )

    return (
        apply_per_distinct_value(df, message_col, id_col, fetch_replies)
        .select("*", "_outcome.*")
        .drop("_outcome")
    )


def answer_prompts(
    prompts: DataFrame, model: Model, instructions: str = ANSWER_INSTRUCTIONS
) -> DataFrame:
    """Add `answer`, `status` and `error` to prepared prompts. A failed call affects only its own question."""
    replies = model(checkpoint_dataframe(prompts), "prompt", instructions)
    return replies.withColumnRenamed("reply", "answer").withColumn(
        "status", call_status()
    )


def call_status() -> Column:
    """Return 'success' where the `error` column is null and 'error' otherwise."""
    return when(isnull("error"), "success").otherwise("error")


def route_with_model_fallback(
    questions: DataFrame, keywords: Keywords, model: Model, threshold: float = 0.5
) -> DataFrame:
    """Call the model to fill null `router_reply` values where keyword confidence is below `threshold`."""
    needs_fallback = (col("confidence") < threshold) & isnull("router_reply")
    classified_df = classify(questions, keywords)
    replies = model(
        classified_df.filter(needs_fallback), "question", ROUTING_INSTRUCTIONS
    )
    fallback_df = replies.withColumn("router_reply", col("reply")).select(
        *questions.columns
    )
    return (
        classified_df.filter(~needs_fallback)
        .select(*questions.columns)
        .unionByName(fallback_df)
    )
