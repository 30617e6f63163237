"""Definitions of the six group-wide views. They run inside the warehouse, so they use only standard SQL.

Columns are written in backticks and tables as `{name}` placeholders; each warehouse backend substitutes its own
identifier quoting.
"""

from __future__ import annotations

from collections.abc import Sequence

# String columns of the log that the views group by or compare.
GROUPED_COLUMNS = (
    "entity",
    "domain",
    "check_level",
    "check_category",
    "status",
    "executed_at",
)

_SCORE = """
    COUNT(*) AS `total_checks`,
    COUNT(CASE WHEN `status` = 'PASS' THEN 1 END) AS `nb_pass`,
    COUNT(CASE WHEN `status` = 'WARN' THEN 1 END) AS `nb_warn`,
    COUNT(CASE WHEN `status` = 'FAIL' THEN 1 END) AS `nb_fail`,
    FLOOR(1E4 * COUNT(CASE WHEN `status` = 'PASS' THEN 1 END) / COUNT(*) + 5E-1) / 1E2 AS `score_pct`"""

QUALITY_VIEWS = {
    "v_quality_summary": f"""
        SELECT `entity`, `domain`, `check_level`, `check_category`, `status`, COUNT(*) AS `nb_checks`,
            SUM(`rows_failed`) AS `total_rows_failed`, AVG(`failed_pct`) AS `avg_failed_pct`,
            MAX(`executed_at`) AS `last_run_at`
        FROM {{data_quality_log}}
        GROUP BY `entity`, `domain`, `check_level`, `check_category`, `status`""",
    "v_quality_score_by_entity": f"""
        SELECT `entity`, {_SCORE},
            COALESCE(MIN(CASE WHEN `status` IN ('FAIL', 'WARN') THEN `status` END), 'PASS') AS `global_status`
        FROM {{data_quality_log}}
        GROUP BY `entity`""",
    "v_quality_score_by_domain": f"""
        SELECT `entity`, `domain`, {_SCORE}
        FROM {{data_quality_log}}
        GROUP BY `entity`, `domain`""",
}


def build_all_entities_view(domain: str, columns: Sequence[str]) -> tuple[str, str]:
    """Return the name and SQL query of the view over a domain's silver rows from all entities."""
    select_list = ", ".join(f"`{column}`" for column in columns)
    return f"v_{domain}_all", f"SELECT {select_list} FROM {{silver_{domain}}}"
