"""Backfills that replay a stored table through a streaming job in batches and return the job's output.

The job stops after each batch and restarts for the next, as it would under a scheduler. After the backfill, it can
continue with live files from the same `landing` directories under its output path.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakegrade.concurrency import map_concurrently, run_concurrently
from lakegrade.domains import CLAIMS, SOURCE_ENTITY_COLUMN, POLICIES
from lakegrade.operators.versions import compute_batch_boundaries, split_into_batches
from lakegrade.plans.inputs import AS_OF, read_keywords, read_rules
from lakegrade.sources import folders
from lakegrade.sources.tables import SCHEMAS, read_table
from lakegrade.streaming import monitors, records
from lakegrade.streaming.job import StreamJob, read_landing_stream
from lakegrade.workspace import new_output_path

BATCHES = 3

# SQL expression that determines each table's arrival order. Other tables default to `row_id`.
_ARRIVAL_ORDER = {"questions": "question_id", "quality_log": "hash(run_id)"}


def stream_silver_claims(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cleanse claims as their files land, writing each row to silver exactly once."""
    job_factory = partial(records.append_silver, domain=CLAIMS, as_of=as_of)
    return replay(spark, data_dir, ["bronze_claims"], job_factory, output)


def stream_duplicate_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each incoming customer that duplicates an earlier row."""
    return replay(
        spark,
        data_dir,
        ["bronze_customer"],
        partial(records.flag_seen_customers, as_of=AS_OF),
        output,
    )


def stream_policy_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert the latest version of each policy as new, updated and duplicate records arrive."""
    job_factory = partial(records.keep_current_versions, domain=POLICIES, as_of=as_of)
    return replay(spark, data_dir, ["bronze_policies"], job_factory, output).select(
        col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
        "policy_id",
        "row_id",
        "customer_id",
        "status",
        "annual_premium_eur",
        "_ingested_at",
        "n_versions",
    )


def stream_orphan_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track policies that have no matching customer yet, streaming both policies and customers."""
    job_factory = partial(records.track_orphans, domain=POLICIES)
    return replay(
        spark, data_dir, ["bronze_policies", "bronze_customer"], job_factory, output
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each entity's policy rule grades as policies arrive."""
    job_factory = partial(
        monitors.keep_scoreboard,
        domain=POLICIES,
        rules=read_rules(spark, data_dir),
        as_of=AS_OF,
    )
    return replay(spark, data_dir, ["bronze_policies"], job_factory, output)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track claim quality per entity and ingestion date, updating past dates when late rows arrive."""
    return replay(
        spark,
        data_dir,
        ["bronze_claims"],
        partial(monitors.keep_daily_claim_quality, as_of=AS_OF),
        output,
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest result of each check as runs are appended to the log, even out of order."""
    return replay(spark, data_dir, ["quality_log"], monitors.keep_status_board, output)


def stream_question_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route questions as they arrive, and maintain hourly counts per route."""
    job_factory = partial(
        monitors.route_arriving_questions, keywords=read_keywords(spark, data_dir)
    )
    return replay(spark, data_dir, ["questions"], job_factory, output)


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    define_job: Callable[..., StreamJob],
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Write each table to its landing directory in the given number of `batches`, running the job after each one.

    `define_job` receives one stream per table and the keyword argument `output`. Batches that were already written are
    skipped, so an interrupted backfill can be resumed by calling this function again.
    """
    output = output or new_output_path(spark, "stream")
    streams = [
        read_landing_stream(spark, f"{output}/landing/{name}", SCHEMAS[name])
        for name in tables
    ]
    job = define_job(*streams, output=output)

    def split_table(name: str) -> list[DataFrame]:
        df = read_table(spark, data_dir, name)
        order_col = expr(_ARRIVAL_ORDER.get(name, "row_id"))
        # Batch boundaries are approximate, so a resumed backfill must reuse those from its first run.
        marker_path = f"{output}/landing/{name}/_borders"
        if not (boundaries_json := folders.read_marker(spark, marker_path)):
            boundaries_json = json.dumps(
                compute_batch_boundaries(df, order_col, batches)
            )
            folders.write_note(spark, marker_path, boundaries_json)
        return split_into_batches(df, order_col, json.loads(boundaries_json))

    for batch_index, batch_dfs in enumerate(
        zip(*map_concurrently(spark, split_table, tables))
    ):
        dfs_by_path = {
            f"{output}/landing/{name}/batch-{batch_index}": batch_df
            for name, batch_df in zip(tables, batch_dfs)
        }
        pending_paths = [
            path
            for path in dfs_by_path
            if not folders.exists(spark, f"{path}/_SUCCESS")
        ]
        run_concurrently(
            spark,
            *[
                partial(dfs_by_path[path].write.parquet, path, "overwrite")
                for path in pending_paths
            ],
        )
        if pending_paths or batch_index == batches - 1:
            job.catch_up()
    return job.read()
