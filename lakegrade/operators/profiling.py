"""Profile ingested data: row counts, quality flags, completeness, freshness, value frequencies and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    regexp_replace,
    when,
    xxhash64,
)

from lakegrade.domains import SOURCE_ENTITY_COLUMN, Domain
from lakegrade.functions.dates import age_hours
from lakegrade.functions.exact import to_money_decimal
from lakegrade.functions.flags import marks_defect
from lakegrade.operators.cleansing import CONVERSIONS, converted
from lakegrade.operators.frames import broadcast_if_small, unpivot_columns, union_all
from lakegrade.operators.ranking import numbered, get_values_at_ranks
from lakegrade.operators.skew import join_null_safe

COMPLETENESS_TARGET_PCT = 95

# Freshness tiers as (name, exclusive upper bound on age in hours).
FRESHNESS_TIERS = (("realtime", 24), ("tactical", 168))


def count_rows_by_domain(silver: Mapping[Domain, DataFrame]) -> DataFrame:
    """Count total and flagged rows per entity and domain. A grand total row is included even for empty input."""
    flagged_df = union_all(
        df.select(
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            lit(domain.name).alias("domain"),
            reduce(or_, map(marks_defect, domain.flags)).alias("flagged"),
        )
        for domain, df in silver.items()
    )
    counts = flagged_df.groupBy("entity", "domain", lit(False).alias("is_total")).agg(
        count("*").alias("nb_rows"), count_if("flagged").alias("nb_flagged")
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("nb_rows", "nb_flagged")
    ]
    return counts.unionByName(
        counts.agg(lit(True).alias("is_total"), *totals), allowMissingColumns=True
    )


def flag_counts(silver: DataFrame, domain: Domain) -> DataFrame:
    """Count total and invalid rows per entity for each of the domain's quality flags."""
    aggs = {
        flag: {"rows_total": count("*"), "rows_bad": count_if(marks_defect(flag))}
        for flag in domain.flags
    }
    return silver.groupBy(col(SOURCE_ENTITY_COLUMN).alias("entity")).agg(
        lit(domain.name).alias("domain"), unpivot_columns("flag", aggs)
    )


def completeness(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Compute bronze null counts, values nulled by cleansing and silver completeness per entity and column.

    A conversion either preserves nulls or fills them all, so the non-null counts before and after give the loss.
    """
    conversions = CONVERSIONS[domain]
    aggs = {
        name: {
            "delivered": count(name),
            "kept": count(
                converted(name, conversions[name]) if name in conversions else name
            ),
        }
        for name in domain.columns
    }
    counts = bronze.groupBy("source_entity").agg(
        count("*").alias("rows_total"), unpivot_columns("column_name", aggs)
    )
    total = col("rows_total")
    bronze_non_null = col("delivered")
    silver_non_null = col("kept")
    return counts.select(
        col("source_entity").alias("entity"),
        lit(domain.name).alias("domain"),
        "column_name",
        total,
        (total - bronze_non_null).alias("null_in_bronze"),
        greatest(bronze_non_null - silver_non_null, lit(0)).alias("lost_in_cleansing"),
        (100 * silver_non_null / total).alias("completeness_pct"),
        (100 * silver_non_null > COMPLETENESS_TARGET_PCT * total).alias("meets_target"),
    )


def lost_values(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Count the raw values nulled by cleansing per entity, column and format pattern (`shape`), with an example.

    The pattern replaces each digit with 9 and each run of letters with 'a', grouping values that share a bad format.
    """
    lost_value_exprs = {
        name: {"value": when(converted(name, conversion).isNull(), col(name))}
        for name, conversion in CONVERSIONS[domain].items()
    }
    lost_df = bronze.select(
        col("source_entity").alias("entity"),
        unpivot_columns("column_name", lost_value_exprs),
    ).dropna()
    pattern = regexp_replace(
        regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9"
    ).alias("shape")
    return lost_df.groupBy(
        "entity", lit(domain.name).alias("domain"), "column_name", pattern
    ).agg(count("*").alias("nb_values"), F.min("value").alias("example"))


def compute_freshness(
    silver: Mapping[Domain, DataFrame], entities: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the data age and freshness tier per domain for every entity in `entities` or the silver tables."""
    ingestion_times = union_all(
        df.select(
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            lit(domain.name).alias("_domain"),
            "_ingested_at",
        )
        for domain, df in silver.items()
    )
    domain_aggs = {
        domain.name: {
            "rows_total": count_if(col("_domain") == domain.name),
            "newest_at": F.max(
                when(col("_domain") == domain.name, col("_ingested_at"))
            ),
        }
        for domain in silver
    }
    all_entities_df = ingestion_times.unionByName(
        entities.select("entity"), allowMissingColumns=True
    )
    latest_df = all_entities_df.groupBy("entity").agg(
        unpivot_columns("domain", domain_aggs)
    )
    age = col("age_hours")
    tiers = [
        when(age.isNull(), "missing"),
        *[when(age < hours, name) for name, hours in FRESHNESS_TIERS],
    ]
    age_df = latest_df.withColumn("age_hours", age_hours(col("newest_at"), as_of))
    return age_df.withColumn("tier", coalesce(*tiers, lit("stale")))


def frequencies(bronze: Mapping[Domain, DataFrame]) -> DataFrame:
    """Count the non-null raw values of each categorical column and rank them by descending frequency."""
    unpivoted_df = union_all(
        df.unpivot(
            lit(domain.name).alias("domain"), domain.coded, "column_name", "value"
        )
        for domain, df in bronze.items()
    )
    counts = (
        unpivoted_df.dropna()
        .groupBy("domain", "column_name", "value")
        .agg(count("*").alias("nb_rows"))
    )
    return numbered(
        counts, ["domain", "column_name"], [desc("nb_rows"), asc("value")], "position"
    )


def overview(silver: DataFrame, domain: Domain) -> DataFrame:
    """Return a domain's row count, exact distinct counts of entities, IDs and customers, and mean amount in euros."""
    return silver.agg(
        lit(domain.name).alias("domain"),
        count("*").alias("nb_rows"),
        count_distinct("entity").alias("nb_entities"),
        count_distinct(domain.key).alias("nb_ids"),
        count_distinct("customer_id").alias("nb_customers"),
        avg(domain.amount_eur).alias("mean_amount_eur"),
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], group_col: str, precision: int = 14
) -> DataFrame:
    """Estimate each column's distinct count per group and overall. The overall rows have a null `group_col`.

    A single scan builds a HyperLogLog sketch per column and group, with a 0.8% standard error at the default precision.
    The overall estimate merges those sketches.
    """
    sketch_aggs = {
        name: {
            "nb_values": count(name),
            "sketch": hll_sketch_agg(
                when(col(name).isNotNull(), xxhash64(name)), precision
            ),
        }
        for name in columns
    }
    sketches = df.groupBy(group_col).agg(unpivot_columns("column_name", sketch_aggs))
    return sketches.groupingSets(
        [["column_name", group_col], ["column_name"]], "column_name", group_col
    ).agg(
        F.sum("nb_values").alias("nb_values"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("nb_values")).alias(
            "approx_distinct"
        ),
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles, one row per group and percentile, with a rank error of at most group size / `accuracy`."""
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    grouped_df = df.groupBy(*keys).agg(
        count(value_col).alias("nb_values"), estimates.alias("_estimates")
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "_estimates")).alias(
        "percentile", value_col
    )
    return grouped_df.select(*keys, "nb_values", exploded).select(
        *keys, "percentile", "nb_values", value_col
    )


def find_upper_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    iqr_factor: int = 3,
    min_rows: int = 8,
) -> DataFrame:
    """Return rows whose amount exceeds their group's upper fence (`ceiling`), defined as Q3 + `iqr_factor` * IQR.

    Quartiles are exact and computed over positive amounts, for groups that have at least `min_rows` of them.
    """
    value = col(amount_col)
    group_size = when(col("group_size") >= min_rows, col("group_size"))
    ranks = {"q1": ceil(group_size / 4), "q3": ceil(3 * group_size / 4)}
    quartiles = get_values_at_ranks(
        df.filter(value > 0), keys, value, floor(log(value) * 256), ranks
    )
    q1, q3 = (F.max(when(col("label") == label, col("value"))) for label in ranks)
    exact_fence = (
        to_money_decimal(q3)
        + iqr_factor * (to_money_decimal(q3) - to_money_decimal(q1))
    ).cast("double")
    fences = quartiles.groupBy(*keys).agg(
        coalesce(exact_fence, q3 + iqr_factor * (q3 - q1)).alias("ceiling")
    )
    return join_null_safe(df, broadcast_if_small(fences), keys).filter(
        value > col("ceiling")
    )
