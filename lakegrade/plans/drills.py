"""Jobs that inject defects into a copy of the data to test the quality rules. The same seed samples the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, ceil, col, count, count_if, isnotnull

from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, POLICIES
from lakegrade.functions.chance import bernoulli
from lakegrade.operators import defects
from lakegrade.operators.defects import SampleQuota, flag_exact_sample
from lakegrade.operators.frames import unpivot_columns
from lakegrade.operators.rules import grade_table, standard_checks
from lakegrade.plans.inputs import AS_OF, SEED, read_rules, silver_of
from lakegrade.sources.parquet import store
from lakegrade.sources.tables import read_bronze
from lakegrade.workspace import get_table_path

DAYS_REPORTED_EARLY = 5


def inject_nulls(
    spark: SparkSession, data_dir: str, rate: float = 0.03, seed: int = SEED
) -> DataFrame:
    """Set each customer's email to null with probability `rate`."""
    return defects.nullify_column(
        _flag_email_sample(spark, data_dir, rate, seed, "blank"), "picked", "email"
    )


def inject_bad_format(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Remove the '@' from each customer's email with probability `rate`."""
    return defects.remove_text(
        _flag_email_sample(spark, data_dir, rate, seed, "format"),
        "picked",
        "email",
        "@",
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = SEED
) -> DataFrame:
    """Duplicate an exact fraction of each entity's customers under new ids.

    The new rows trigger the duplicate flag but pass the id checks.
    """
    flagged = flag_exact_sample(
        read_bronze(spark, data_dir, CUSTOMER),
        {"picked": SampleQuota(rate)},
        "source_entity",
        seed,
    )
    with_duplicates = defects.add_copies(flagged, "picked", CUSTOMER.key, seed)
    return with_duplicates.select(
        "row_id", "source_entity", "is_copy", *CUSTOMER.columns
    )


def inject_constant(
    spark: SparkSession, data_dir: str, rate: float = 0.005, seed: int = SEED
) -> DataFrame:
    """Set an unknown product code on an exact fraction of each entity's policies (at least one)."""
    policies = read_bronze(spark, data_dir, POLICIES)
    flagged = _flag_quota_sample(
        policies,
        "product",
        SampleQuota(rate, at_least=1),
        seed,
        original_product_type="product_type",
    )
    return defects.overwrite(flagged, "picked", "product_type", "UNKNOWN_PRODUCT")


def inject_negative(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Make the local and euro premiums negative in an exact fraction of each entity's policies (at least one)."""
    original_cols = {
        "original_premium": POLICIES.amount,
        "original_premium_eur": POLICIES.amount_eur,
    }
    policies = silver_of(spark, data_dir, POLICIES, spread=False)
    flagged = _flag_quota_sample(
        policies, "sign", SampleQuota(rate, at_least=1), seed, **original_cols
    )
    return defects.make_negative(
        flagged, "picked", [POLICIES.amount, POLICIES.amount_eur]
    )


def inject_date_inversion(
    spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = SEED
) -> DataFrame:
    """Move the declaration date before the incident date in an exact fraction of each entity's claims."""
    original_cols = {
        "incident_date": "incident_date",
        "original_declaration_date": "declaration_date",
    }
    claims = silver_of(spark, data_dir, CLAIMS, spread=False)
    flagged = _flag_quota_sample(
        claims, "dates", SampleQuota(rate, bround), seed, **original_cols
    )
    return _invert_claim_dates(flagged, "picked")


def defect_detection(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Inject four defect types into valid claims, write the corrupted copy, and compare check results before and after."""
    claims = silver_of(spark, data_dir, CLAIMS)
    quotas = {
        "claims_completeness_id": SampleQuota(
            0.002, ceil, eligible=isnotnull("claim_id")
        ),
        "claims_status_valid": SampleQuota(
            0.005, ceil, eligible=col("status_is_valid")
        ),
        "claims_amount_positive": SampleQuota(
            0.01, ceil, eligible=col("amount_is_valid")
        ),
        "claims_date_coherence": SampleQuota(
            0.02, ceil, eligible=col("dates_are_coherent")
        ),
    }
    corrupted = flag_exact_sample(claims, quotas, SOURCE_ENTITY_COLUMN, seed)
    corrupted = defects.nullify_column(corrupted, "claims_completeness_id", "claim_id")
    corrupted = defects.overwrite(corrupted, "claims_status_valid", "status", "UNKNOWN")
    corrupted = defects.make_negative(
        corrupted, "claims_amount_positive", [CLAIMS.amount, CLAIMS.amount_eur]
    )
    corrupted = _invert_claim_dates(corrupted, "claims_date_coherence")
    stored = store(corrupted, get_table_path(spark, output, "damaged_claims"))

    checks = {name: standard_checks(CLAIMS, AS_OF)[name] for name in quotas}
    rules = read_rules(spark, data_dir)
    join_keys = ["entity", "check_name", "rows_total"]

    def run_checks(df: DataFrame, suffix: str) -> DataFrame:
        results = grade_table(df, checks, rules)
        return results.selectExpr(
            *join_keys, f"rows_failed AS failed_{suffix}", f"status AS status_{suffix}"
        )

    injected_counts = stored.groupBy(col(SOURCE_ENTITY_COLUMN).alias("entity")).agg(
        count("*").alias("rows_total"),
        unpivot_columns(
            "check_name", {name: {"injected": count_if(name)} for name in quotas}
        ),
    )
    comparison = injected_counts.join(run_checks(claims, "before"), join_keys).join(
        run_checks(stored, "after"), join_keys
    )
    return comparison.select(
        *join_keys,
        "injected",
        "failed_before",
        "failed_after",
        "status_before",
        "status_after",
    )


def _invert_claim_dates(claims: DataFrame, picked: str) -> DataFrame:
    return defects.invert_dates(
        claims, picked, "incident_date", "declaration_date", DAYS_REPORTED_EARLY
    )


def _flag_email_sample(
    spark: SparkSession, data_dir: str, rate: float, seed: int, purpose: str
) -> DataFrame:
    return read_bronze(spark, data_dir, CUSTOMER).select(
        "row_id",
        "source_entity",
        col("email").alias("original_email"),
        bernoulli(col("row_id"), rate, seed, purpose).alias("picked"),
        "email",
    )


def _flag_quota_sample(
    df: DataFrame, purpose: str, quota: SampleQuota, seed: int, **original_cols: str
) -> DataFrame:
    """Flag an exact sample of each entity's rows.

    Return the row id and source entity, `original_cols` under their aliases, the sample size and flag, and the columns
    to corrupt.
    """
    df = df.withColumnRenamed(SOURCE_ENTITY_COLUMN, "source_entity")
    return flag_exact_sample(df, {purpose: quota}, "source_entity", seed).select(
        "row_id",
        "source_entity",
        *[col(column).alias(alias) for alias, column in original_cols.items()],
        col(f"n_{purpose}").alias("n_picked"),
        col(purpose).alias("picked"),
        *[column for column in original_cols.values() if column not in original_cols],
    )
