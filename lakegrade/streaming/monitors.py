"""Streaming jobs that maintain metrics: rule grades, daily quality, latest check statuses and question routing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, Domain
from lakegrade.functions.dates import HOUR, floor_time, to_utc_date
from lakegrade.functions.exact import to_money_decimal
from lakegrade.operators.checks import RowCheck, UniqueCheck, count_duplicate_pairs
from lakegrade.operators.cleansing import cleanse_rows
from lakegrade.operators.frames import unpivot_columns, alias_columns
from lakegrade.operators.history import CHECK_KEY, get_latest_statuses
from lakegrade.operators.routing import Keywords, route
from lakegrade.operators.rules import GRADE_COLUMNS, Rule, grade, standard_checks
from lakegrade.sources.keyed_table import KeyedTable
from lakegrade.sources.live_table import DoubleBufferedTable
from lakegrade.streaming.job import (
    IS_ARRIVAL,
    StreamJob,
    build_append_writer,
    build_update_writer,
    build_upsert_writer,
    with_key_totals,
)

_SCOREBOARD_SCHEMA = (
    "entity string, check_name string, rows_total bigint, rows_failed bigint, failed_pct double, status string, "
    "offending_rows bigint, last_batch bigint"
)


def keep_scoreboard(
    bronze: DataFrame,
    domain: Domain,
    rules: Sequence[Rule],
    output: str,
    as_of: datetime,
) -> StreamJob:
    """Maintain the grades of the standard claim or policy rules over all rows received so far.

    Each micro-batch adds its counts to the stored totals. Every scoreboard row records the last batch ID, so a
    replayed batch is not double-counted.
    """
    if domain == CUSTOMER:
        raise ValueError(
            "the customer rules include freshness, which cannot be summed over batches"
        )
    checks = standard_checks(domain, as_of)
    fail_conditions = {
        name: check.fails
        for name, check in checks.items()
        if isinstance(check, RowCheck)
    }
    unique_check_name = next(
        name for name, check in checks.items() if isinstance(check, UniqueCheck)
    )
    keys = ["entity", domain.key]
    silver_df = cleanse_rows(bronze, domain, as_of)
    flags_df = silver_df.select(
        col(SOURCE_ENTITY_COLUMN).alias("entity"),
        domain.key,
        *alias_columns(fail_conditions),
    )
    # Also count checks that have no rule, so their totals are complete if a rule is added later.
    rules_by_name = {rule.check_name: rule for rule in rules}
    effective_rules = [
        rules_by_name.get(name, Rule(name, domain.name)) for name in checks
    ]
    scoreboard = DoubleBufferedTable(
        bronze.sparkSession, f"{output}/scoreboard", _SCOREBOARD_SCHEMA
    )

    def count_duplicate_rows(key_count: Column) -> Column:
        return when(key_count > 1, key_count).otherwise(0)

    def update_scoreboard(batch: DataFrame, batch_id: int) -> None:
        key_counts_df = batch.groupBy(*keys).agg(
            F.max("_copies").alias("_copies"),
            *[count_if(name).alias(name) for name in (IS_ARRIVAL, *fail_conditions)],
        )
        delta_cols = {name: col(name) for name in fail_conditions}
        delta_cols[unique_check_name] = count_duplicate_rows(
            col("_copies")
        ) - count_duplicate_rows(col("_copies") - col(IS_ARRIVAL))
        deltas_df = key_counts_df.groupBy("entity").agg(
            F.sum(IS_ARRIVAL).alias("more_rows_total"),
            unpivot_columns(
                "check_name",
                {
                    name: {"more_offending_rows": F.sum(delta)}
                    for name, delta in delta_cols.items()
                },
            ),
        )
        is_new_batch = coalesce(F.max("last_batch"), lit(-1)) < batch_id
        total_cols = {
            name: coalesce(F.max(name), lit(0))
            + coalesce(when(is_new_batch, F.max(f"more_{name}")), lit(0))
            for name in ("rows_total", "offending_rows")
        }
        combined_df = scoreboard.read().unionByName(deltas_df, allowMissingColumns=True)
        totals_df = combined_df.groupBy("entity", "check_name").agg(
            *alias_columns(total_cols), lit(batch_id).cast("long").alias("last_batch")
        )
        offending_rows = col("offending_rows")
        rows_failed = when(
            col("check_name") == unique_check_name,
            count_duplicate_pairs(offending_rows),
        ).otherwise(offending_rows)
        scoreboard.replace(
            grade(totals_df.withColumn("rows_failed", rows_failed), effective_rules)
        )

    def read_scoreboard() -> DataFrame:
        return (
            scoreboard.read()
            .filter(col("check_name").isin(*rules_by_name))
            .select("entity", "check_name", *GRADE_COLUMNS)
        )

    writers = {
        "scoreboard": build_update_writer(
            with_key_totals(flags_df, keys, _copies=count(domain.key)),
            update_scoreboard,
        )
    }
    return StreamJob(output, writers, read_scoreboard)


def keep_daily_claim_quality(
    bronze: DataFrame, output: str, as_of: datetime
) -> StreamJob:
    """Maintain invalid claim counts per entity and UTC ingestion date. Late rows update the date they belong to."""
    daily_df = (
        cleanse_rows(bronze, CLAIMS, as_of)
        .groupBy(
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            to_utc_date(col("_ingested_at")).alias("ingest_day"),
        )
        .agg(
            count("*").alias("rows_total"),
            count_if(isnull("claim_id")).alias("null_ids"),
            count_if(~col("amount_is_valid")).alias("bad_amounts"),
            count_if(~col("dates_are_coherent")).alias("bad_dates"),
            count_if(~col("status_is_valid")).alias("bad_statuses"),
        )
    )
    table = KeyedTable(
        bronze.sparkSession, f"{output}/days", daily_df.schema, ["entity", "ingest_day"]
    )
    return StreamJob(output, {"days": build_upsert_writer(daily_df, table)}, table.read)


def keep_status_board(log: DataFrame, output: str) -> StreamJob:
    """Maintain the latest result of each check as runs are appended to the log, even out of order."""
    latest_df = get_latest_statuses(log)
    table = KeyedTable(log.sparkSession, f"{output}/board", latest_df.schema, CHECK_KEY)
    return StreamJob(
        output, {"board": build_upsert_writer(latest_df, table)}, table.read
    )


def route_arriving_questions(
    questions: DataFrame, keywords: Keywords, output: str
) -> StreamJob:
    """Append each question with its route to `routed`, and maintain route counts per UTC hour."""
    routed_df = route(questions, keywords)
    hourly_df = routed_df.groupBy(
        floor_time(col("asked_at"), HOUR).alias("hour_start"), "strategy", "method"
    ).agg(
        count("*").alias("nb_questions"),
        (F.sum(to_money_decimal(col("confidence"))).cast("double") / count("*")).alias(
            "avg_confidence"
        ),
    )
    table = KeyedTable(
        questions.sparkSession,
        f"{output}/hours",
        hourly_df.schema,
        ["hour_start", "strategy", "method"],
    )
    writers = {
        "routed": build_append_writer(routed_df, f"{output}/routed"),
        "hours": build_upsert_writer(hourly_df, table),
    }
    return StreamJob(output, writers, table.read)
