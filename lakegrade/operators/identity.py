"""Resolve customer identities across entities, and build golden records and the single customer view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
)

from lakegrade.domains import SOURCE_ENTITY_COLUMN, MIN_BIRTH_DATE
from lakegrade.functions.exact import money_sum
from lakegrade.functions.text import clean_text
from lakegrade.operators.components import connected_components
from lakegrade.operators.skew import top_n_per_group, with_group_aggregates
from lakegrade.workspace import checkpoint_dataframe

# Identifiers shared by more rows than this are treated as placeholders (e.g. a switchboard number) and not matched on.
MAX_ROWS_PER_IDENTIFIER = 10


def build_identity_edges(
    customers: DataFrame, max_rows_per_identifier: int = MAX_ROWS_PER_IDENTIFIER
) -> DataFrame:
    """Build edges (`a`, `b`) from the lowest `row_id` with each identifier to the other rows that share it.

    One row over the limit is enough to detect a placeholder, so no task has to receive all the rows of a hot key.
    """
    identifiers = customers.select(
        "row_id", posexplode(array(*_build_match_keys())).alias("kind", "value")
    ).dropna()
    window = Window.partitionBy("value", "kind")
    candidate_edges = top_n_per_group(
        identifiers, ["value", "kind"], ["row_id"], max_rows_per_identifier + 1
    ).select(
        F.min("row_id").over(window).alias("a"),
        col("row_id").alias("b"),
        count("*").over(window).alias("seen"),
    )
    return candidate_edges.filter(
        (col("seen") <= max_rows_per_identifier) & (col("a") != col("b"))
    ).drop("seen")


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each customer row's keys with a `person` ID shared by all transitively linked rows."""
    labels = connected_components(build_identity_edges(customers)).toDF(
        "row_id", "person"
    )
    labelled = customers.select("row_id", SOURCE_ENTITY_COLUMN, "customer_id").join(
        labels, "row_id", "left"
    )
    return checkpoint_dataframe(
        labelled.withColumn("person", coalesce("person", "row_id"))
    )


def assign_master_ids(identities: DataFrame) -> DataFrame:
    """Add `master_id` (the person's lowest `row_id`), group size and entity count to `resolve_identities` output."""
    with_master_ids = with_group_aggregates(
        identities,
        ["person"],
        "row_id",
        master_id=F.min("row_id"),
        group_size=count("*"),
        nb_entities=size(collect_set(SOURCE_ENTITY_COLUMN)).cast("long"),
    )
    return with_master_ids.drop("person").withColumnRenamed(
        SOURCE_ENTITY_COLUMN, "source_entity"
    )


def build_single_customer_view(
    identities: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return one row per person from `resolve_identities`, with policy and claim totals across all entities.

    The three tables are unioned and aggregated per customer ID, and each ID is assigned to the person on its first
    customer row. Avoiding a join prevents fan-out from corporate IDs with many policies or from duplicate customers.
    """
    keys = ("customer_id", SOURCE_ENTITY_COLUMN)
    is_active = col("status") == "ACTIVE"
    policy_metrics = policies.select(
        *keys,
        lit(1).alias("nb_policies"),
        is_active.cast("int").alias("active_policies"),
        when(is_active, col("annual_premium_eur")).alias("active_premium_eur"),
    )
    claim_metrics = claims.select(
        *keys,
        lit(1).alias("nb_claims"),
        col("claim_amount_eur").alias("total_claims_eur"),
        col("incident_date").alias("last_incident_date"),
    )
    aggregates = [
        coalesce(F.sum("nb_policies"), lit(0)).alias("nb_policies"),
        coalesce(F.sum("active_policies"), lit(0)).alias("active_policies"),
        coalesce(money_sum(col("active_premium_eur")), lit(0.0)).alias(
            "active_premium_eur"
        ),
        coalesce(F.sum("nb_claims"), lit(0)).alias("nb_claims"),
        coalesce(money_sum(col("total_claims_eur")), lit(0.0)).alias(
            "total_claims_eur"
        ),
        F.max("last_incident_date").alias("last_incident_date"),
    ]
    customer_totals = (
        identities.unionByName(policy_metrics, allowMissingColumns=True)
        .unionByName(claim_metrics, allowMissingColumns=True)
        .filter(isnotnull("customer_id"))
        .groupBy(*keys)
        .agg(min_by("person", "row_id").alias("person"), *aggregates)
    )
    return (
        identities.unionByName(
            customer_totals.filter(isnotnull("person")).drop(*keys),
            allowMissingColumns=True,
        )
        .groupBy("person")
        .agg(
            F.min("row_id").alias("master_id"),
            count("row_id").alias("nb_records"),
            size(collect_set(SOURCE_ENTITY_COLUMN)).cast("long").alias("nb_entities"),
            *aggregates,
        )
        .drop("person")
    )


def build_golden_records(identities: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one record per person from `resolve_identities`, using the latest valid value of each attribute.

    Names and addresses each come from a single row, so a street is never paired with another record's city.
    Placeholders are ignored: emails shared by too many rows, `MIN_BIRTH_DATE`, and blank or stringified-null addresses.
    """

    def get_latest_valid(is_valid: Column, *columns: str) -> list[Column]:
        latest = F.max(when(is_valid, struct("_ingested_at", "row_id", *columns)))
        return [latest[column].alias(column) for column in columns]

    email_counts = with_group_aggregates(
        customers.select("row_id", "email"), ["email"], "row_id", holders=count("*")
    )
    return (
        customers.withColumn("address", clean_text(col("address")))
        .join(identities.select("row_id", "person"), "row_id")
        .join(email_counts.drop("email"), "row_id")
        .groupBy("person")
        .agg(
            F.min("row_id").alias("master_id"),
            count("*").alias("nb_records"),
            *get_latest_valid(
                (col("first_name") != "") & (col("last_name") != ""),
                "first_name",
                "last_name",
            ),
            *get_latest_valid(
                col("dob_is_valid") & (col("date_of_birth") != MIN_BIRTH_DATE),
                "date_of_birth",
            ),
            *get_latest_valid(
                col("email_is_valid") & (col("holders") <= MAX_ROWS_PER_IDENTIFIER),
                "email",
            ),
            *get_latest_valid(
                (col("address") != "") & (col("city") != ""),
                "address",
                "postal_code",
                "city",
                "country",
            ),
            F.min("customer_since").alias("customer_since"),
        )
        .drop("person")
    )


def _build_match_keys() -> list[Column]:
    """Return the match keys: customer ID within an entity, email, phone number, and name with date of birth."""

    def build_composite_key(*parts: Column) -> Column:
        return concat(
            *[
                expr
                for part in parts
                for expr in (length(part).cast("string"), lit(":"), part)
            ]
        )

    phone_digits = regexp_replace("phone", "[^0-9]", "")
    has_name_and_dob = (
        (col("first_name") != "") & (col("last_name") != "") & col("dob_is_valid")
    )
    return [
        build_composite_key(col(SOURCE_ENTITY_COLUMN), col("customer_id")),
        when(col("email_is_valid"), col("email")),
        when(length(phone_digits) >= 7, phone_digits),
        when(
            has_name_and_dob,
            build_composite_key(
                lower("first_name"),
                lower("last_name"),
                col("date_of_birth").cast("string"),
            ),
        ),
    ]
