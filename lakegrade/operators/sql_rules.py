"""Custom SQL rules that data stewards can add without code changes.

Each rule is a Spark SQL query that returns the number of failing rows. It may use four placeholders: `{table}`
(one entity's silver rows in the rule's domain), `{customer_table}` (the same entity's customers),
`'{expected_country}'` (its country) and `{today}`. It cannot read files, other tables or table-valued functions.

Each rule uses the cheapest applicable execution strategy:

1. Two common patterns are converted to built-in checks. Filtered row counts share a single table scan, and a count of
   rows with no matching customer becomes a skew-safe foreign key check. If a condition raises an error, the batch is
   bisected to isolate that rule, so the others still share scans.
2. Other queries that use only `{table}` become lateral subqueries, which Spark decorrelates into a group-by on entity.
3. Remaining rules, and any that raised an error above, run as one query per entity, with multiple entities per job.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.types import NumericType

from lakegrade.concurrency import (
    SPARK_ERRORS,
    map_concurrently,
    run_with_failure_isolation,
    summarize_error,
    run_concurrently,
)
from lakegrade.domains import CUSTOMER, SOURCE_ENTITY_COLUMN, Domain
from lakegrade.functions.dates import to_utc, to_utc_timestamp_ntz
from lakegrade.operators.checks import (
    InvalidCheck,
    Check,
    ForeignKeyCheck,
    RowCheck,
    count_failures,
)
from lakegrade.operators.frames import collect_small_table, create_literal_df, union_all
from lakegrade.operators.read_only_sql import (
    InvalidQueryError,
    UnsafeQueryError,
    validate_query,
    escape_string_literal,
    temporary_views,
    bind_tables,
    strip_trailing_semicolons,
)
from lakegrade.operators.rules import LOCAL_LEVEL, Rule, grade, with_expected_country
from lakegrade.workspace import checkpoint_dataframe

ENTITIES_PER_JOB = 32

_SIMPLE_COUNT_PATTERN = re.compile(
    r"\s*select\s+count\(\s*[*1]\s*\)\s+from\s+\{table\}\s+where\b(.*)", re.I | re.S
)
_ORPHAN_COUNT_PATTERN = re.compile(
    r"""\s* select \s+ count\(\s*[*1]\s*\) \s+ from \s+ \{table\} \s+ (?:as\s+)? (?P<child>\w+)
    \s+ where \s+ not \s+ exists \s* \(
    \s* select \s+ [*1] \s+ from \s+ \{customer_table\} \s+ (?:as\s+)? (?P<parent>\w+)
    \s+ where \s+ (?P<left>\w+)\.customer_id \s* = \s* (?P<right>\w+)\.customer_id \s* \)""",
    re.VERBOSE,
)
_ENTITY_PLACEHOLDER_PATTERN = re.compile(r"\{(table|customer_table|expected_country)\}")
_PLACEHOLDER_PATTERN = re.compile(r"\{(table|customer_table|expected_country|today)\}")
_TABLE_NAMES = {"table": "rule_table", "customer_table": "rule_customer_table"}
_COUNTS_SCHEMA = "entity string, check_name string, rows_total bigint, rows_failed bigint, error string"


def run_sql_rules(
    silver: Mapping[Domain, DataFrame],
    rules: Sequence[Rule],
    entities: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Run and grade each rule for every entity with rows in its domain. Local rules apply only to their own entity.

    A rule is graded ERROR if its SQL is missing, invalid, not read-only, fails, or does not return a single count. The
    `error` column gives the reason, and the other rules still run. Silver tables should ideally be partitioned by entity.
    """
    spark = entities.sparkSession
    tables = {domain.name: _to_utc_timestamp_ntz(df) for domain, df in silver.items()}
    with temporary_views(spark, tables) as views:
        queries = RuleQueryBuilder(spark, views, to_utc(as_of).date())

        def run_domain_rules(domain: str) -> list[DataFrame]:
            domain_rules = [rule for rule in rules if rule.domain == domain]
            df = with_expected_country(tables[domain], entities)
            return _count_domain_failures(
                queries, df, domain_rules, silver.get(CUSTOMER)
            )

        count_dfs = [
            counts_df
            for dfs in map_concurrently(spark, run_domain_rules, tables)
            for counts_df in dfs
        ]
    return grade(
        union_all([create_literal_df(spark, [], _COUNTS_SCHEMA), *count_dfs]), rules
    )


def get_sql_validation_errors(
    silver: Mapping[Domain, DataFrame], rules: Sequence[Rule], as_of: datetime
) -> list[str | None]:
    """Return each rule's SQL validation error, or None if valid. Uses only the table schemas and runs no queries."""
    spark = next(iter(silver.values())).sparkSession
    with temporary_views(
        spark, {domain.name: _to_utc_timestamp_ntz(df) for domain, df in silver.items()}
    ) as views:
        return map_concurrently(
            spark, RuleQueryBuilder(spark, views, to_utc(as_of).date()).fault, rules
        )


@dataclass(frozen=True)
class RuleQueryBuilder:
    """Builds rule queries against the silver table `views`, which are keyed by domain."""

    spark: SparkSession
    views: Mapping[str, str]
    today: date

    def fault(self, rule: Rule) -> str | None:
        """Return the rule's validation error, or None if it is valid.

        A valid rule is a single read-only query that reads only its two allowed tables and returns one numeric column.
        """
        try:
            if rule.domain not in self.views:
                raise InvalidQueryError(f"there is no domain {rule.domain}")
            validate_query(
                self.spark, self.filled(rule.sql_text or ""), _TABLE_NAMES.values()
            )
            schema = self.for_entity(rule, "", "").schema
        except (UnsafeQueryError, *SPARK_ERRORS) as error:
            return summarize_error(error)
        is_single_numeric_column = len(schema) == 1 and isinstance(
            schema[0].dataType, NumericType
        )
        return (
            None
            if is_single_numeric_column
            else "the query does not have one numeric column"
        )

    def for_entity(self, rule: Rule, entity: str, country: str) -> DataFrame:
        """Build a validated rule's query for a single entity."""
        entity_subqueries = {
            name: f"SELECT * FROM {self.views[domain]} WHERE {SOURCE_ENTITY_COLUMN} = '{escape_string_literal(entity)}'"
            for name, domain in zip(_TABLE_NAMES.values(), (rule.domain, CUSTOMER.name))
            if domain in self.views
        }
        return self.spark.sql(
            bind_tables(self.filled(rule.sql_text, country), entity_subqueries)
        )

    def for_all_entities(self, rule: Rule) -> DataFrame:
        """Build a validated rule's query as a lateral join over all entities, with the entity as the first column."""
        view = self.views[rule.domain]
        entity_subquery = (
            f"(SELECT * FROM {view} WHERE {SOURCE_ENTITY_COLUMN} = _judged._name)"
        )
        query = self.filled(rule.sql_text.replace("{table}", entity_subquery))
        entity_names_query = (
            f"SELECT DISTINCT {SOURCE_ENTITY_COLUMN} AS _name FROM {view}"
        )
        return self.spark.sql(
            f"SELECT * FROM ({entity_names_query}) _judged, LATERAL ({query}\n)"
        )

    def filled(self, text: str, country: str = "") -> str:
        """Substitute the placeholders in a SQL template."""
        values = _TABLE_NAMES | {
            "expected_country": escape_string_literal(country),
            "today": f"DATE '{self.today.isoformat()}'",
        }
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: values[match[1]], strip_trailing_semicolons(text)
        )


def _count_domain_failures(
    queries: RuleQueryBuilder,
    df: DataFrame,
    rules: Sequence[Rule],
    customers_df: DataFrame | None,
) -> list[DataFrame]:
    spark = queries.spark
    checks = dict(
        zip(
            rules,
            map_concurrently(
                spark, lambda rule: _rule_to_check(queries, rule, customers_df), rules
            ),
        )
    )

    def run_batch(batch: Sequence[Rule]) -> DataFrame:
        counts_df = count_failures(
            _filter_to_rule_entities(df, batch),
            {rule.check_name: checks[rule] for rule in batch},
        )
        for rule in batch:
            if rule.check_level == LOCAL_LEVEL:
                counts_df = counts_df.filter(
                    (col("check_name") != rule.check_name)
                    | (col("entity") == rule.entity)
                )
        return checkpoint_dataframe(counts_df)

    def run_builtin_checks() -> list[DataFrame]:
        count_dfs, errors_by_rule = run_with_failure_isolation(
            [rule for rule in rules if checks[rule]], run_batch
        )
        return count_dfs + [
            _count_by_entity(
                queries,
                rule,
                _count_rows_by_entity(_filter_to_rule_entities(df, [rule])),
            )
            for rule in errors_by_rule
        ]

    def run_standalone_rule(rule: Rule) -> DataFrame:
        totals = _count_rows_by_entity(_filter_to_rule_entities(df, [rule]))
        use_lateral_join = (
            rule.check_level != LOCAL_LEVEL
            and _ENTITY_PLACEHOLDER_PATTERN.findall(rule.sql_text) == ["table"]
        )
        counts_df = (
            _count_with_lateral_join(queries, rule, totals)
            if use_lateral_join
            else None
        )
        return (
            _count_by_entity(queries, rule, totals) if counts_df is None else counts_df
        )

    standalone_rules = [rule for rule in rules if not checks[rule]]
    return [
        counts_df
        for dfs in run_concurrently(
            spark,
            run_builtin_checks,
            lambda: map_concurrently(spark, run_standalone_rule, standalone_rules),
        )
        for counts_df in dfs
    ]


def _filter_to_rule_entities(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    all_local = all(rule.check_level == LOCAL_LEVEL for rule in rules)
    return (
        df.filter(col(SOURCE_ENTITY_COLUMN).isin([rule.entity for rule in rules]))
        if all_local
        else df
    )


def _count_rows_by_entity(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(SOURCE_ENTITY_COLUMN, "_expected_country")
        .count()
        .toDF("entity", "country", "rows_total")
    )


def _rule_to_check(
    queries: RuleQueryBuilder, rule: Rule, customers_df: DataFrame | None
) -> Check | None:
    if validation_error := queries.fault(rule):
        return InvalidCheck(validation_error)
    text = strip_trailing_semicolons(rule.sql_text)
    if customers_df is not None and _is_orphan_count_query(text):
        return ForeignKeyCheck("customer_id", customers_df)
    match = _SIMPLE_COUNT_PATTERN.fullmatch(
        text.replace("'{expected_country}'", " _expected_country ")
    )
    if (
        match is None
        or _ENTITY_PLACEHOLDER_PATTERN.search(match[1])
        or "select" in match[1].lower()
    ):
        return None
    condition = f"({queries.filled(match[1])}\n)"
    try:
        validate_query(queries.spark, f"SELECT {condition}", ())
    except UnsafeQueryError:
        return None
    if rule.check_level == LOCAL_LEVEL:
        return RowCheck(when(col(SOURCE_ENTITY_COLUMN) == rule.entity, expr(condition)))
    return RowCheck(expr(condition))


def _is_orphan_count_query(text: str) -> bool:
    match = _ORPHAN_COUNT_PATTERN.fullmatch(text.lower())
    if match is None:
        return False
    child_alias, parent_alias, *join_aliases = match.groups()
    return child_alias != parent_alias and set(join_aliases) == {
        child_alias,
        parent_alias,
    }


def _count_with_lateral_join(
    queries: RuleQueryBuilder, rule: Rule, totals: DataFrame
) -> DataFrame | None:
    """Count failing rows for all entities in one query. Return None if any entity produces an error."""
    try:
        counts_df = _materialise_counts(rule, queries.for_all_entities(rule), totals)
    except SPARK_ERRORS:
        return None
    return counts_df if counts_df.filter("error IS NOT NULL").isEmpty() else None


def _count_by_entity(
    queries: RuleQueryBuilder, rule: Rule, totals: DataFrame
) -> DataFrame:
    def run_batch(batch: Sequence[tuple]) -> DataFrame:
        entity_dfs = [
            queries.for_entity(rule, entity, country).select(lit(entity), "*")
            for entity, country, _ in batch
        ]
        results_df = union_all(df.toDF("entity", "value") for df in entity_dfs)
        return _materialise_counts(
            rule, results_df, create_literal_df(queries.spark, batch, totals.schema)
        )

    entities = collect_small_table(totals, "entities")
    count_dfs = []
    error_rows = []
    for start in range(0, len(entities), ENTITIES_PER_JOB):
        batch_dfs, failures = run_with_failure_isolation(
            entities[start : start + ENTITIES_PER_JOB], run_batch
        )
        count_dfs += batch_dfs
        error_rows += [
            (row.entity, rule.check_name, row.rows_total, None, summarize_error(error))
            for row, error in failures.items()
        ]
    return union_all(
        [*count_dfs, create_literal_df(queries.spark, error_rows, _COUNTS_SCHEMA)]
    )


def _materialise_counts(
    rule: Rule, results_df: DataFrame, totals: DataFrame
) -> DataFrame:
    """Validate and checkpoint each entity's failure count from the rule's full query results."""
    value = F.max("value")
    count = when(
        (F.count("*") == 1) & (value >= 0) & (value == value.try_cast("long")),
        value.try_cast("long"),
    )
    counts_df = (
        results_df.toDF("entity", "value")
        .groupBy("entity")
        .agg(count.alias("rows_failed"))
    )
    error = when(
        isnull("rows_failed"), "the query did not return a single non-negative integer"
    ).alias("error")
    check_name = lit(rule.check_name).alias("check_name")
    all_entities_df = totals.join(counts_df, "entity", "left")
    return checkpoint_dataframe(
        all_entities_df.select("entity", check_name, "rows_total", "rows_failed", error)
    )


def _to_utc_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert timestamps to UTC TIMESTAMP_NTZ so rule casts and comparisons do not depend on the session time zone."""
    return df.withColumns(
        {
            name: to_utc_timestamp_ntz(col(name))
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )
