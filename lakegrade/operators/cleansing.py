"""Bronze-to-silver transformations: cast, clean and flag raw rows. Rows are never dropped, merged or split."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lakegrade.domains import (
    CLAIM_STATUSES,
    CLAIMS,
    CUSTOMER,
    SOURCE_ENTITY_COLUMN,
    MIN_BIRTH_DATE,
    POLICIES,
    PRODUCT_TYPES,
    Domain,
)
from lakegrade.functions.dates import days_between, to_utc, timestamp_literal
from lakegrade.functions.flags import (
    is_between,
    is_email,
    is_in,
    is_ordered,
    is_positive,
)
from lakegrade.functions.parsing import (
    parse_cents,
    parse_count,
    parse_date,
    parse_number,
    parse_timestamp,
)
from lakegrade.functions.text import clean_code, clean_email, clean_text
from lakegrade.operators.duplicates import flag_duplicates_except_first

Conversion = Callable[[Column], Column]

# Bronze-to-silver conversion for each column. Unlisted columns pass through unchanged.
CONVERSIONS: dict[Domain, dict[str, Conversion]] = {
    CUSTOMER: {
        "first_name": clean_text,
        "last_name": clean_text,
        "date_of_birth": parse_date,
        "email": clean_email,
        "city": clean_text,
        "country": clean_text,
        "customer_since": parse_date,
        "kyc_status": clean_code,
        "segment": clean_code,
        "nb_active_contracts": parse_count,
        "annual_premium_local": parse_number,
        "annual_premium_eur": parse_cents,
        "_ingested_at": parse_timestamp,
    },
    CLAIMS: {
        "entity": clean_text,
        "product_type": clean_code,
        "claim_type": clean_text,
        "incident_date": parse_date,
        "declaration_date": parse_date,
        "claim_amount": parse_number,
        "claim_amount_eur": parse_cents,
        "status": clean_code,
        "_ingested_at": parse_timestamp,
    },
    POLICIES: {
        "entity": clean_text,
        "product_type": clean_code,
        "start_date": parse_date,
        "end_date": parse_date,
        "annual_premium": parse_number,
        "annual_premium_eur": parse_cents,
        "status": clean_code,
        "payment_frequency": clean_code,
        "_ingested_at": parse_timestamp,
    },
}

# Deduplication key: customer rows that match on these silver columns represent the same person.
PERSON_KEY = (
    "last_name",
    "first_name",
    "date_of_birth",
    "entity",
    SOURCE_ENTITY_COLUMN,
)

AUDIT_COLUMNS = (SOURCE_ENTITY_COLUMN, "_silver_domain", "_silver_processed_at")


def to_silver(bronze: DataFrame, domain: Domain, as_of: datetime) -> DataFrame:
    """Build a domain's silver table. Only the customer duplicate flag needs a shuffle, and only if it is read."""
    silver = cleanse_rows(bronze, domain, as_of)
    if domain != CUSTOMER:
        return silver
    flagged = flag_duplicates_except_first(silver, PERSON_KEY, "_is_duplicate")
    return flagged.selectExpr(
        *[
            f"`{name}`"
            for name in sorted(flagged.columns, key=AUDIT_COLUMNS.__contains__)
        ]
    )


def cleanse_rows(bronze: DataFrame, domain: Domain, as_of: datetime) -> DataFrame:
    """Apply the stateless, row-level cleansing steps. Also works on streaming DataFrames."""
    flagged = convert_columns(bronze, CONVERSIONS[domain]).withColumns(
        _build_derived_columns(domain, to_utc(as_of).date())
    )
    return with_audit_columns(flagged, domain, as_of)


def convert_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Apply each conversion to its column, skipping columns that are missing from `df`."""
    columns = set(df.columns)
    return df.withColumns(
        {
            name: converted(name, func)
            for name, func in conversions.items()
            if name in columns
        }
    )


def with_audit_columns(df: DataFrame, domain: Domain, as_of: datetime) -> DataFrame:
    """Add audit columns for the source entity, domain and processing time, and drop `source_entity`."""
    values = (col("source_entity"), lit(domain.name), timestamp_literal(as_of))
    return df.withColumns(dict(zip(AUDIT_COLUMNS, values))).drop("source_entity")


@lru_cache(maxsize=256)
def converted(name: str, conversion: Conversion) -> Column:
    """Apply `conversion` to the named column. Expressions are immutable, so they are cached and shared across jobs."""
    return conversion(col(name))


@lru_cache(maxsize=32)
def _build_derived_columns(domain: Domain, today: date) -> dict[str, Column]:
    if domain == CUSTOMER:
        return {
            "email_is_valid": is_email(col("email")),
            "dob_is_valid": is_between(col("date_of_birth"), MIN_BIRTH_DATE, today),
        }
    if domain == CLAIMS:
        return {
            "amount_is_valid": is_positive(col("claim_amount")),
            "dates_are_coherent": is_ordered(
                col("incident_date"), col("declaration_date")
            ),
            "status_is_valid": is_in(col("status"), CLAIM_STATUSES),
        }
    return {
        "premium_is_valid": is_positive(col("annual_premium")),
        "dates_are_coherent": is_ordered(
            col("start_date"), col("end_date"), strict=True
        ),
        "product_is_valid": is_in(col("product_type"), PRODUCT_TYPES),
        "policy_duration_days": days_between(col("start_date"), col("end_date")),
    }
