"""Answer quantitative questions with LLM-generated SQL, allowing only read-only queries.

Queries can only be planned on the driver, so it fetches each distinct query once, regardless of how many questions
produced it. Result rows are never collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from lakegrade.concurrency import (
    SPARK_ERRORS,
    map_concurrently,
    run_with_failure_isolation,
    summarize_error,
)
from lakegrade.functions.text import strip
from lakegrade.operators.chat import Model
from lakegrade.operators.frames import parse_schema, create_literal_df, union_all
from lakegrade.operators.read_only_sql import (
    InvalidQueryError,
    UnsafeQueryError,
    validate_joins,
    validate_query,
    quote_identifier,
)
from lakegrade.operators.skew import (
    tiled_join,
    skew_safe_left_join,
    get_shuffle_partitions,
)
from lakegrade.sources.parquet import read_parquet
from lakegrade.sources.warehouse import to_export_types
from lakegrade.workspace import ScratchDirectory

# Warehouse schema name exposed to the model.
SCHEMA_NAME = "gold"
QUERIES_PER_JOB = 16

# A query containing one of these keywords anywhere is rejected before it is parsed.
_DENYLIST_PATTERN = "(?i)(drop|delete|update|insert|alter|truncate|exec|execute) "
_QUERY_BATCH_SIZE = 8 * QUERIES_PER_JOB
_ROW_SCHEMA = (
    "sql_query string, status string, reason string, row_order bigint, "
    "cells array<struct<column_name: string, number_value: double, text_value: string>>"
)
# Use ANSI SQL in UTC, and block access to files and configuration variables.
_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


def answer_with_sql(
    questions_df: DataFrame, database: str, tables: Sequence[str], model: Model
) -> DataFrame:
    """Generate and run each question's `sql_query` on `tables` in `database`, returning one row per question and cell.

    `status` is 'ok', 'missing' (the model returned no SQL), 'refused' (the query could write or has unbounded cost) or
    'failed' (it cannot run on those tables); all but 'ok' include a `reason`. Each cell has `row_no` in query order,
    `column_no`, `column_name` and a `number_value` or `text_value`. A question with no result cells still gets one row.
    """
    runner = _QueryRunner(_create_isolated_session(questions_df), database, tables)
    replies_df = model(
        questions_df.select("question_id", "question"),
        "question",
        runner.instructions(),
    )
    with ScratchDirectory(questions_df.sparkSession, "sql-answers") as scratch:
        queries_df = scratch.store(
            replies_df.select(
                "question_id", extract_sql(col("reply")).alias("sql_query"), "error"
            )
        )
        queries = (
            query
            for (query,) in queries_df.select("sql_query")
            .dropna()
            .distinct()
            .toLocalIterator()
        )
        results_path = scratch.new_path()
        while batch := list(islice(queries, _QUERY_BATCH_SIZE)):
            runner.store_results(batch, results_path)
        results_df = scratch.store(
            _with_row_numbers(
                read_parquet(questions_df.sparkSession, results_path, _ROW_SCHEMA).drop(
                    "job"
                )
            )
        )
        # Fill null join keys and add a row for each query without results, so the inner join keeps every question.
        keyed_df = queries_df.fillna({"sql_query": ""})
        unmatched_df = (
            keyed_df.select("sql_query")
            .distinct()
            .subtract(results_df.select("sql_query").distinct())
        )
        answers_df = tiled_join(
            keyed_df,
            results_df.unionByName(unmatched_df, allowMissingColumns=True),
            "sql_query",
        )

    is_sql_missing = col("sql_query") == ""
    cells_df = answers_df.select("*", posexplode_outer("cells").alias("place", "cell"))
    return cells_df.select(
        "question_id",
        coalesce("status", when(is_sql_missing, "missing").otherwise("ok")).alias(
            "status"
        ),
        when(~is_sql_missing, col("sql_query")).alias("sql_query"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "row_no",
        (col("place") + 1).alias("column_no"),
        "cell.*",
        coalesce(
            "reason", "error", when(is_sql_missing, "the reply holds no SQL")
        ).alias("reason"),
    )


def extract_sql(reply: Column) -> Column:
    """Strip code fences from a model reply and return everything from the first SELECT or WITH, or null if absent."""
    sql_text = regexp_extract(
        regexp_replace(reply, "(?i)```(sql)?", ""),
        r"(?is)(select|with)(?![\p{L}\p{N}_]).*",
        0,
    )
    return nullif(strip(sql_text), lit(""))


@dataclass(frozen=True)
class _QueryRunner:
    spark: SparkSession
    database: str
    tables: Sequence[str]

    def instructions(self) -> str:
        """Build the model prompt, reading table schemas from the catalog so they cannot go stale."""
        dtypes_by_table = {
            name: self.spark.table(f"{quote_identifier(self.database)}.{name}").dtypes
            for name in self.tables
        }
        schemas = [
            f"{SCHEMA_NAME}.{name}({', '.join(map(' '.join, dtypes))})"
            for name, dtypes in dtypes_by_table.items()
        ]
        return (
            "Reply with one standard SQL query that answers the question, and nothing else. A row of the log is the "
            "result of one check in one run. Use only these tables:\n"
            + "\n".join(schemas)
        )

    def store_results(self, queries: Sequence[str], results_path: str) -> None:
        """Run queries in batches and write the results. Failed batches are bisected so the other queries still run."""

        def write_results(dfs: Sequence[DataFrame]) -> None:
            union_all(dfs).write.parquet(f"{results_path}/job=j{uuid4().hex}")

        def run_batch(batch: Sequence[str]) -> dict[str, Exception]:
            return run_with_failure_isolation(
                batch,
                lambda sub_batch: write_results([plans[query] for query in sub_batch]),
            )[1]

        plans = dict(zip(queries, map_concurrently(self.spark, self._plan, queries)))
        errors = {
            query: outcome
            for query, outcome in plans.items()
            if isinstance(outcome, Exception)
        }
        valid_queries = [query for query in queries if query not in errors]
        batches = [
            valid_queries[start : start + QUERIES_PER_JOB]
            for start in range(0, len(valid_queries), QUERIES_PER_JOB)
        ]
        for failures in map_concurrently(self.spark, run_batch, batches):
            errors |= failures
        error_rows = [
            (query, _error_to_status(error), summarize_error(error))
            for query, error in errors.items()
        ]
        write_results([create_literal_df(self.spark, error_rows, _ROW_SCHEMA)])

    def _plan(self, query: str) -> DataFrame | Exception:
        if match := re.search(_DENYLIST_PATTERN, query):
            return UnsafeQueryError(f"the text holds the word {match[1].upper()}")
        try:
            validated_query = validate_query(
                self.spark, query, [f"{SCHEMA_NAME}.{name}" for name in self.tables]
            )
            return _result_to_cells(
                validate_joins(self.spark.sql(self._in_database(validated_query))),
                query,
            )
        except (UnsafeQueryError, *SPARK_ERRORS) as error:
            return error

    def _in_database(self, query: str) -> str:
        """Replace each table's schema qualifier with the real database name, skipping string literals and comments."""
        prefix = rf"""([`"]?)\b{SCHEMA_NAME}\2(?=\s*\.\s*[`"]?(?:{"|".join(self.tables)})\b)"""
        pattern = re.compile(
            rf"('(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/)|{prefix}",
            re.IGNORECASE | re.DOTALL,
        )
        return pattern.sub(
            lambda match: match[1] or quote_identifier(self.database), query
        )


def _error_to_status(error: Exception) -> str:
    return (
        "failed" if isinstance(error, (InvalidQueryError, *SPARK_ERRORS)) else "refused"
    )


def _create_isolated_session(questions_df: DataFrame) -> SparkSession:
    session = questions_df.sparkSession.newSession()
    for name, value in (
        _SESSION_CONFIG
        | {"spark.sql.shuffle.partitions": get_shuffle_partitions(questions_df)}
    ).items():
        session.conf.set(name, value)
    return session


def _result_to_cells(result_df: DataFrame, query: str) -> DataFrame:
    export_df = to_export_types(
        result_df.toDF(*[f"value{index}" for index in range(len(result_df.columns))])
    )
    cells = []
    for name, field in zip(result_df.columns, export_df.schema):
        target_type = "double" if isinstance(field.dataType, NumericType) else "string"
        values = [
            (col(field.name) if dtype == target_type else lit(None)).cast(dtype)
            for dtype in ("double", "string")
        ]
        cells.append(
            struct(lit(name), *values).cast(
                parse_schema(_ROW_SCHEMA)["cells"].dataType.elementType
            )
        )
    null_string = lit(None).cast("string")
    columns = (
        lit(query),
        null_string,
        null_string,
        monotonically_increasing_id(),
        array(*cells),
    )
    return export_df.select(*columns).toDF(*parse_schema(_ROW_SCHEMA).names)


def _with_row_numbers(results_df: DataFrame) -> DataFrame:
    """Add `row_no` and `n_rows` without sorting the results, using the partition ID and row index in `row_order`."""
    keyed_df = results_df.withColumn(
        "part", struct("sql_query", shiftright("row_order", 33).alias("number"))
    )
    partition_sizes_df = keyed_df.groupBy("part").agg(
        count("row_order").alias("size"), F.min("row_order").alias("first")
    )
    query_window = Window.partitionBy("part.sql_query")
    offset = (
        F.sum("size").over(query_window.orderBy("part.number"))
        - col("size")
        - col("first")
        + 1
    )
    offsets_df = partition_sizes_df.select(
        "part", offset.alias("shift"), F.sum("size").over(query_window).alias("n_rows")
    )
    joined_df = skew_safe_left_join(keyed_df, offsets_df, "part", "row_order")
    return joined_df.withColumn("row_no", col("row_order") + col("shift")).drop(
        "part", "shift", "row_order"
    )
