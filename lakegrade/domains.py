"""Schemas and code lists for the three data domains that every entity delivers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Silver table column that identifies each row's source entity.
SOURCE_ENTITY_COLUMN = "_silver_entity"

CLAIM_STATUSES = ("OPEN", "IN_REVIEW", "CLOSED", "REJECTED", "PAID")
PRODUCT_TYPES = ("AUTO", "HOME", "HEALTH", "LIFE", "TRAVEL", "LIABILITY")
MIN_BIRTH_DATE = date(1900, 1, 1)
EXTREME_CLAIM_EUR = 500_000


@dataclass(frozen=True)
class Domain:
    """Table definition for a data domain: its source columns, column roles and silver quality flags."""

    name: str
    key: str
    amount: str
    amount_eur: str
    columns: tuple[str, ...]
    flags: tuple[str, ...]
    coded: tuple[str, ...]

    @property
    def file_schema(self) -> StructType:
        """Source file schema. All columns are strings to preserve leading zeros in codes."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def bronze_schema(self) -> StructType:
        """Bronze table schema: the record's position and source entity, followed by the source columns."""
        lineage_fields = [
            StructField("row_id", LongType()),
            StructField("source_entity", StringType()),
        ]
        return StructType(lineage_fields + self.file_schema.fields)


CUSTOMER = Domain(
    name="customer",
    key="customer_id",
    amount="annual_premium_local",
    amount_eur="annual_premium_eur",
    columns=(
        "customer_id",
        "entity",
        "first_name",
        "last_name",
        "date_of_birth",
        "email",
        "phone",
        "address",
        "city",
        "country",
        "postal_code",
        "customer_since",
        "kyc_status",
        "segment",
        "nb_active_contracts",
        "annual_premium_local",
        "annual_premium_eur",
        "currency",
        "_ingested_at",
    ),
    flags=("email_is_valid", "dob_is_valid", "_is_duplicate"),
    coded=("segment", "kyc_status"),
)

CLAIMS = Domain(
    name="claims",
    key="claim_id",
    amount="claim_amount",
    amount_eur="claim_amount_eur",
    columns=(
        "claim_id",
        "customer_id",
        "entity",
        "product_type",
        "claim_type",
        "incident_date",
        "declaration_date",
        "claim_amount",
        "claim_amount_eur",
        "currency",
        "status",
        "description",
        "_ingested_at",
    ),
    flags=("amount_is_valid", "dates_are_coherent", "status_is_valid"),
    coded=("product_type", "status"),
)

POLICIES = Domain(
    name="policies",
    key="policy_id",
    amount="annual_premium",
    amount_eur="annual_premium_eur",
    columns=(
        "policy_id",
        "customer_id",
        "entity",
        "product_type",
        "start_date",
        "end_date",
        "annual_premium",
        "annual_premium_eur",
        "currency",
        "status",
        "payment_frequency",
        "_ingested_at",
    ),
    flags=("premium_is_valid", "dates_are_coherent", "product_is_valid"),
    coded=("product_type", "status"),
)

DOMAINS = (CUSTOMER, CLAIMS, POLICIES)
