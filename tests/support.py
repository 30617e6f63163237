"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakegrade import specifications
from lakegrade.domains import Domain
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.frames import parse_schema, create_literal_df
from lakegrade.plans.inputs import AS_OF
from lakegrade.sources.tables import LOG_SCHEMA, SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing fields with null."""
    struct = parse_schema(schema)
    assert all(set(row) <= set(struct.names) for row in rows)
    return create_literal_df(
        spark, [[row.get(name) for name in struct.names] for row in rows], struct
    )


def make_bronze_df(spark: SparkSession, domain: Domain, rows: list[dict]) -> DataFrame:
    """Build a bronze DataFrame, defaulting `row_id` to the 1-based row number and `source_entity` to 'north'."""
    bronze_rows = [
        {"row_id": row_id, "source_entity": "north", **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return make_df(spark, domain.bronze_schema, bronze_rows)


def make_silver_df(spark: SparkSession, domain: Domain, rows: list[dict]) -> DataFrame:
    return to_silver(make_bronze_df(spark, domain, rows), domain, AS_OF)


def make_log_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {
        "run_id": "r1",
        "executed_at": utc(2024, 1, 1),
        "entity": "north",
        "domain": "claims",
        "check_level": "domain_specific",
        "check_name": "some_check",
        "check_category": "Range",
        "status": "PASS",
    }
    return make_df(spark, LOG_SCHEMA, [defaults | row for row in rows])


def make_data_dir(
    spark: SparkSession, folder: Path, like: str | None = None, **tables: Iterable[dict]
) -> str:
    """Write the given tables to `folder` as Parquet. Other tables are copied from `like` if set, or written empty."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, []))
        if like and name not in tables:
            shutil.copyfile(Path(like, f"{name}.parquet"), folder / f"{name}.parquet")
            continue
        if name.startswith("bronze_"):
            rows = [
                {"row_id": row_id, "source_entity": "north", **row}
                for row_id, row in enumerate(rows, start=1)
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(parse_schema(schema))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, normalizing timestamps to UTC."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_row_sort_key,
    )


def values(df: DataFrame, column: str, by: str = "row_id") -> list:
    """Collect the values of `column`, ordered by the `by` column."""
    return [
        row["value"]
        for row in collect_dicts(df.orderBy(by).select(df[column].alias("value")))
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that both inputs have the same rows, ignoring row order and allowing a small floating-point tolerance."""
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(
        *(
            sorted(rows, key=lambda row: _row_sort_key(row.values()))
            for rows in (actual_rows, expected_rows)
        )
    ):
        assert list(left) == list(right)
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def get_expected_rows(data_dir: str, job_name: str) -> list[dict]:
    """Return a job's expected rows by running its reference SQL query."""
    return collect_dicts(run_sql(data_dir, specifications.build_query(job_name)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Map each Parquet or CSV part file under `folder` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in folder.rglob("part-*")
        if file.is_file()
    }


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _row_sort_key(row) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
