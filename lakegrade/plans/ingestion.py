"""Ingestion jobs that load source deliveries and maintain the silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    unix_seconds,
)

from lakegrade.concurrency import run_concurrently
from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, POLICIES, Domain
from lakegrade.functions.dates import (
    add_years,
    add_days_capped,
    to_utc,
    timestamp_literal,
)
from lakegrade.functions.exact import money_sum
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.frames import union_all
from lakegrade.operators.profiling import count_rows_by_domain
from lakegrade.operators.skew import get_latest_records
from lakegrade.operators.versions import (
    compute_batch_boundaries,
    split_into_batches,
    get_rows_to_upsert,
)
from lakegrade.plans.inputs import AS_OF, silver_of
from lakegrade.plans.stages import cleanse_deliveries
from lakegrade.sources.csv_folders import write_deliveries
from lakegrade.sources.deliveries import DeliverySource, ExportedTableSource
from lakegrade.sources.intake import Intake
from lakegrade.sources.keyed_table import KeyedTable
from lakegrade.sources.parquet import store, store_by_entity
from lakegrade.sources.raw_files import (
    parse_valid_records,
    records_to_bronze,
    audit_files,
    get_overlong_records,
    split_records,
)
from lakegrade.sources.tables import read_bronze, read_table
from lakegrade.workspace import (
    ScratchDirectory,
    checkpoint_dataframe,
    new_output_path,
    get_table_path,
)

REPORTING_DAYS = 30

# Claim versions are ordered by ingestion time, then file path (null for bronze, so it sorts lowest), then row position.
CLAIM_KEY = ("claim_id", SOURCE_ENTITY_COLUMN)
CLAIM_VERSION = ("_ingested_at", "path", "row_id")


def silver_customer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cast, cleanse and flag customers, marking duplicates, and write them partitioned by entity."""
    return _build_silver_table(spark, data_dir, CUSTOMER, output, as_of)


def silver_claims(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cast, cleanse and flag claims, and write them partitioned by entity."""
    return _build_silver_table(spark, data_dir, CLAIMS, output, as_of)


def silver_policies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cast, cleanse and flag policies, add their duration, and write them partitioned by entity."""
    return _build_silver_table(spark, data_dir, POLICIES, output, as_of)


def bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write silver tables from the CSV deliveries of all entities and domains, and return total and flagged row counts."""
    with ScratchDirectory(spark, "bronze") as scratch:
        silver_dir = output or new_output_path(spark, "silver")
        return count_rows_by_domain(
            cleanse_deliveries(
                spark,
                ExportedTableSource(data_dir),
                scratch.new_path(),
                silver_dir,
                as_of,
            )
        )


def bronze_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export raw customers to one CSV directory per entity, then read the files back and return the result.

    Most tools cannot distinguish an empty string from a null, so both are written as an empty field.
    """
    export_dir = get_table_path(spark, output, "customer_export")
    customers_df = read_bronze(spark, data_dir, CUSTOMER).replace(
        "", None, subset=list(CUSTOMER.columns)
    )
    write_deliveries(customers_df, export_dir, CUSTOMER, keep_others=False)
    return DeliverySource(export_dir).take_in(
        spark, CUSTOMER, get_table_path(spark, output, "customer_read_back")
    )


def claim_files_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each raw claim file using its own header. Overlong records are quarantined in the `overlong_records` table."""
    records_df = split_records(read_table(spark, data_dir, "claim_files", spread=True))
    store(
        get_overlong_records(records_df),
        get_table_path(spark, output, "overlong_records"),
    )
    return parse_valid_records(records_df, CLAIMS.columns)


def claim_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw claim file's header and record lengths against the claims schema before loading."""
    return audit_files(
        split_records(read_table(spark, data_dir, "claim_files", spread=True)),
        CLAIMS.columns,
    )


def delivery_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    earlier_loads: Sequence[timedelta] = (timedelta(days=7),),
) -> DataFrame:
    """Load each claim file into bronze and silver exactly once, and return the ledger of per-file load metrics.

    Each offset in `earlier_loads` triggers a load of the files delivered before `as_of - offset`. The final load
    considers all files.
    """
    intake = Intake(spark, get_table_path(spark, output, CLAIMS.name), CLAIMS)
    files = read_table(spark, data_dir, "claim_files", spread=True)
    for offset in earlier_loads:
        intake.load(
            files.filter(col("delivered_at") < timestamp_literal(as_of - offset)), as_of
        )
    intake.load(files, as_of)
    metric_columns = (
        "nb_rows",
        "nb_flagged",
        "nb_rejected",
        col("total_eur").alias("total_claims_eur"),
    )
    return intake.ledger().select("path", "source_entity", "load_no", *metric_columns)


def silver_entity_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write silver claims, then overwrite the partitions of entities that redelivered files, as of one day later."""
    path = get_table_path(spark, output, CLAIMS.name)
    store_by_entity(silver_of(spark, data_dir, CLAIMS, as_of), path)
    redelivered_df = _cleanse_claim_files(
        read_table(spark, data_dir, "claim_files", spread=True),
        as_of + timedelta(days=1),
    )
    refreshed_df = store_by_entity(redelivered_df.drop("path"), path, keep_others=True)
    return refreshed_df.groupBy(col(SOURCE_ENTITY_COLUMN).alias("entity")).agg(
        count("*").alias("nb_rows"),
        count_if("amount_is_valid").alias("valid_amounts"),
        money_sum(col("claim_amount_eur")).alias("total_claims_eur"),
        F.max("_silver_processed_at").alias("processed_at"),
    )


def claims_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = 2,
) -> DataFrame:
    """Load the latest version of each claim, then upsert the claim files in batches ordered by delivery time."""
    output = output or new_output_path(spark, "current-claims")
    initial_df = silver_of(spark, data_dir, CLAIMS, as_of).withColumn(
        "path", lit(None).cast("string")
    )
    current = KeyedTable(spark, f"{output}/current", initial_df.schema, CLAIM_KEY)
    run_concurrently(
        spark,
        lambda: current.replace(
            get_latest_records(
                initial_df.filter(isnotnull("claim_id")), CLAIM_KEY, CLAIM_VERSION
            )
        ),
        lambda: store(
            initial_df.filter(isnull("claim_id")), f"{output}/without_id/batch=0"
        ),
    )
    files = read_table(spark, data_dir, "claim_files", spread=True)
    delivery_time = unix_seconds("delivered_at")
    for batch_id, batch_df in enumerate(
        split_into_batches(
            files,
            delivery_time,
            compute_batch_boundaries(files, delivery_time, batches),
        ),
        start=1,
    ):
        merge_claim_files(
            current, batch_df, f"{output}/without_id/batch={batch_id}", as_of
        )
    return current.read().select(
        col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
        "claim_id",
        "customer_id",
        "status",
        "claim_amount_eur",
        "_ingested_at",
        coalesce("path", lit("bronze")).alias("origin"),
    )


def merge_claim_files(
    current: KeyedTable, files: DataFrame, quarantine_path: str, as_of: datetime
) -> None:
    """Upsert a batch of claim files into `current`. Rows with a null claim ID are written to `quarantine_path`."""
    claims_df = checkpoint_dataframe(_cleanse_claim_files(files, as_of))
    keyed_df = claims_df.filter(isnotnull("claim_id"))
    changes_df = get_rows_to_upsert(
        keyed_df, current.read(around=keyed_df), CLAIM_KEY, CLAIM_VERSION
    )
    run_concurrently(
        current.spark,
        lambda: current.upsert(changes_df),
        lambda: store(claims_df.filter(isnull("claim_id")), quarantine_path),
    )


def term_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each policy's first anniversary and each claim's reporting deadline."""
    terms_by_domain = {
        POLICIES: ("start_date", add_years(col("start_date"))),
        CLAIMS: (
            "incident_date",
            add_days_capped(col("incident_date"), REPORTING_DAYS, to_utc(as_of).date()),
        ),
    }
    return union_all(
        silver_of(spark, data_dir, domain, as_of).select(
            lit(domain.name).alias("domain"),
            "row_id",
            col(base_column).alias("base_date"),
            term_date.alias("term_date"),
        )
        for domain, (base_column, term_date) in terms_by_domain.items()
    )


def _build_silver_table(
    spark: SparkSession,
    data_dir: str,
    domain: Domain,
    output: str | None,
    as_of: datetime,
) -> DataFrame:
    return store_by_entity(
        silver_of(spark, data_dir, domain, as_of),
        get_table_path(spark, output, domain.name),
    )


def _cleanse_claim_files(files: DataFrame, as_of: datetime) -> DataFrame:
    """Convert raw claim files to silver rows, keeping the source `path` column."""
    return to_silver(
        records_to_bronze(split_records(files), CLAIMS.columns).drop("record_no"),
        CLAIMS,
        as_of,
    )
