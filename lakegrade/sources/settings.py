"""Load YAML settings as DataFrames with the same schemas as the corresponding input tables."""

from __future__ import annotations

from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from lakegrade.operators.frames import create_literal_df
from lakegrade.sources.tables import SCHEMAS

STANDARD_RULES_FILE = Path(__file__).with_name("standard_rules.yaml")

_ENTITY_FIELDS = ("name", "country", "currency", "locale", "timezone")


def load_rules(
    spark: SparkSession, file: str | Path = STANDARD_RULES_FILE
) -> DataFrame:
    """Load the `quality_rules` table from a file that groups rules by domain, then by level."""
    rows = [
        (
            rule["name"],
            domain,
            level,
            *(
                rule.get(field)
                for field in ("entity", "category", "description", "sql")
            ),
            *(
                _to_optional_float(rule.get(field))
                for field in ("warn_threshold", "fail_threshold")
            ),
        )
        for domain, levels in _load_yaml(file).items()
        for level, rules in (levels or {}).items()
        for rule in rules or []
    ]
    return create_literal_df(spark, rows, SCHEMAS["quality_rules"])


def load_entities(spark: SparkSession, file: str | Path) -> DataFrame:
    """Load the `entities` table from the mapping under the `entities` key, preserving file order."""
    rows = [
        (entity, *(details.get(field) for field in _ENTITY_FIELDS), list_order)
        for list_order, (entity, details) in enumerate(
            _load_yaml(file)["entities"].items(), start=1
        )
    ]
    return create_literal_df(spark, rows, SCHEMAS["entities"])


def load_fx_rates(spark: SparkSession, file: str | Path) -> DataFrame:
    """Load the `fx_rates` table from the `fx_rates` key, which maps each currency to its rate in euros per unit."""
    rows = [
        (currency, float(rate))
        for currency, rate in _load_yaml(file).get("fx_rates", {}).items()
    ]
    return create_literal_df(spark, rows, SCHEMAS["fx_rates"])


def _load_yaml(file: str | Path) -> dict:
    return yaml.safe_load(Path(file).read_text(encoding="utf-8")) or {}


def _to_optional_float(value: object) -> float | None:
    return None if value is None else float(value)
