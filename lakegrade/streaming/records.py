"""Streaming jobs that maintain record-level tables: silver rows, duplicate customers, current versions and orphans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, struct

from lakegrade.domains import CUSTOMER, SOURCE_ENTITY_COLUMN, Domain
from lakegrade.operators.cleansing import PERSON_KEY, cleanse_rows
from lakegrade.operators.frames import broadcast_if_small
from lakegrade.operators.integrity import flag_orphans
from lakegrade.operators.skew import with_group_aggregates
from lakegrade.sources.keyed_table import DELETED, KeyedTable
from lakegrade.sources.parquet import read_by_entity, read_parquet
from lakegrade.streaming.job import (
    IS_ARRIVAL,
    StreamJob,
    build_append_writer,
    build_update_writer,
    build_upsert_writer,
    with_key_totals,
)

_FLAGGED_SCHEMA = "row_id bigint, source_entity string, customer_id string, first_row_id bigint, _is_duplicate boolean"


def append_silver(
    bronze: DataFrame, domain: Domain, output: str, as_of: datetime
) -> StreamJob:
    """Cleanse incoming rows and append them exactly once to the silver table, partitioned by entity."""
    silver_df = cleanse_rows(bronze, domain, as_of)
    path = f"{output}/silver"
    writers = {"silver": build_append_writer(silver_df, path, SOURCE_ENTITY_COLUMN)}
    return StreamJob(
        output,
        writers,
        lambda: read_by_entity(bronze.sparkSession, path, silver_df.schema),
    )


def flag_seen_customers(bronze: DataFrame, output: str, as_of: datetime) -> StreamJob:
    """Append each incoming customer with the `first_row_id` for its person key, flagging other rows as duplicates."""
    customers_df = cleanse_rows(bronze, CUSTOMER, as_of).select(
        "row_id", "customer_id", *PERSON_KEY
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _cache_batch(batch):
            enriched_df = with_group_aggregates(
                batch, PERSON_KEY, "row_id", first_row_id=F.min("_first")
            ).filter(IS_ARRIVAL)
            flagged_df = enriched_df.select(
                "row_id",
                col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
                "customer_id",
                "first_row_id",
                (col("first_row_id") != col("row_id")).alias("_is_duplicate"),
            )
            flagged_df.write.mode("overwrite").parquet(
                f"{output}/flagged/batch={batch_id}"
            )

    writers = {
        "persons": build_update_writer(
            with_key_totals(customers_df, PERSON_KEY, _first=F.min("row_id")),
            write_batch,
        )
    }
    spark = bronze.sparkSession
    return StreamJob(
        output,
        writers,
        lambda: read_parquet(spark, f"{output}/flagged", _FLAGGED_SCHEMA).drop("batch"),
    )


def keep_current_versions(
    bronze: DataFrame, domain: Domain, output: str, as_of: datetime
) -> StreamJob:
    """Upsert the latest silver row and `n_versions` for each ID and entity, breaking ties by highest `row_id`.

    Rows with a null ID are written separately to `without_id`.
    """
    silver_df = cleanse_rows(bronze, domain, as_of)
    keys = [domain.key, SOURCE_ENTITY_COLUMN]
    version_cols = ["_ingested_at", "row_id"]
    payload_cols = [
        name for name in silver_df.columns if name not in keys + version_cols
    ]
    current_df = (
        silver_df.filter(isnotnull(domain.key))
        .groupBy(*keys)
        .agg(
            F.max(struct(*version_cols, *payload_cols)).alias("newest"),
            count("*").alias("n_versions"),
        )
        .select(*keys, "newest.*", "n_versions")
    )
    table = KeyedTable(
        bronze.sparkSession, f"{output}/current", current_df.schema, keys
    )
    writers = {
        "current": build_upsert_writer(current_df, table),
        "without_id": build_append_writer(
            silver_df.filter(isnull(domain.key)), f"{output}/without_id"
        ),
    }
    return StreamJob(output, writers, table.read)


def track_orphans(
    children: DataFrame, customers: DataFrame, domain: Domain, output: str
) -> StreamJob:
    """Maintain a table of policies or claims with no matching customer, deleting each once its customer arrives."""
    keys = ["customer_id", "source_entity"]
    child_keys_df = children.select(
        "row_id", "source_entity", domain.key, "customer_id"
    )
    orphan_table = KeyedTable(
        children.sparkSession,
        f"{output}/pending",
        child_keys_df.schema,
        ["row_id", *keys],
        bucket_by=keys,
    )
    combined_df = child_keys_df.unionByName(
        customers.select(*keys).dropna(), allowMissingColumns=True
    )
    updates_df = with_key_totals(
        combined_df, keys, _has_customer=bool_or(isnull("row_id"))
    )

    def update_orphans(batch: DataFrame, _: int) -> None:
        with _cache_batch(batch):
            customer_keys_df = batch.filter("_has_customer").select(*keys)
            flagged_df = flag_orphans(
                batch.filter(IS_ARRIVAL).select(*child_keys_df.columns),
                customer_keys_df,
                keys,
                "_is_orphan",
            )
            new_orphans_df = flagged_df.filter("_is_orphan").select(
                *child_keys_df.columns, lit(False).alias(DELETED)
            )
            # Read only the buckets for this batch's customers, and broadcast small key sets to avoid a shuffle.
            resolved_df = orphan_table.read(around=customer_keys_df).join(
                broadcast_if_small(customer_keys_df), keys, "left_semi"
            )
            orphan_table.upsert(
                new_orphans_df.unionByName(resolved_df.withColumn(DELETED, lit(True)))
            )

    filtered_df = updates_df.filter(isnotnull("row_id") | col("_has_customer"))
    return StreamJob(
        output,
        {"orphans": build_update_writer(filtered_df, update_orphans)},
        orphan_table.read,
    )


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch that is read more than once, so that the state store is updated only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
