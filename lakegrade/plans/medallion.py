"""The end-to-end pipeline from CSV deliveries to the group dashboard, with a single restartable entry point."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from lakegrade.concurrency import map_concurrently_to_dict
from lakegrade.domains import DOMAINS, Domain
from lakegrade.functions.dates import to_utc
from lakegrade.operators.rules import Rule
from lakegrade.plans import stages
from lakegrade.plans.inputs import AS_OF, RUN_ID, read_rules
from lakegrade.sources import folders
from lakegrade.sources.deliveries import (
    DeliverySource,
    ExportedTableSource,
    read_ingested_bronze,
)
from lakegrade.sources.parquet import read_silver
from lakegrade.sources.quality_log import open_current_log
from lakegrade.sources.tables import read_table
from lakegrade.sources.warehouse import CatalogWarehouse, Warehouse
from lakegrade.workspace import new_output_path

STAGES = ("silver", "quality", "warehouse", "gold")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakePaths:
    """Output paths of the pipeline stages under a single root directory."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def log(self) -> str:
        return f"{self.root}/quality_log"

    @property
    def report(self) -> str:
        return f"{self.root}/quality_report"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"

    def warehouse(
        self, spark: SparkSession, database: str | None = None
    ) -> CatalogWarehouse:
        """Return a catalog warehouse stored in this lake. The default database name is unique to the lake's root."""
        database = (
            database or f"lakegrade_{sha256(self.root.encode()).hexdigest()[:12]}"
        )
        return CatalogWarehouse(spark, database, f"{self.root}/warehouse")


def run_medallion(
    spark: SparkSession,
    deliveries: DeliverySource | str,
    output: str,
    rules: Sequence[Rule],
    entities: DataFrame,
    *,
    as_of: datetime,
    run_id: str,
    warehouse: Warehouse | None = None,
    start_at: str | None = None,
    use_rule_sql: bool = False,
) -> DataFrame:
    """Cleanse and validate the CSV files under `deliveries`, load the warehouse, build gold and return the dashboard.

    The first stage parses the files once and writes both bronze and silver. Later stages read only what is stored
    under `output`, so the two layers always come from the same files. An incomplete run with the same run ID, as-of
    time and files resumes at the interrupted stage; `start_at` sets the starting stage explicitly. Failed checks are
    recorded as results and do not abort the pipeline. See `check_silver` for `use_rule_sql`.
    """
    deliveries = (
        DeliverySource(deliveries) if isinstance(deliveries, str) else deliveries
    )
    lake = LakePaths(output)
    warehouse = warehouse or lake.warehouse(spark)

    def read_bronze_tables() -> dict[Domain, DataFrame]:
        return map_concurrently_to_dict(
            spark,
            DOMAINS,
            lambda domain: read_ingested_bronze(
                spark, f"{lake.bronze}/{domain.name}", domain
            ),
        )

    @cache
    def read_silver_tables() -> dict[Domain, DataFrame]:
        return map_concurrently_to_dict(
            spark, DOMAINS, partial(read_silver, spark, lake.silver)
        )

    stage_runners = {
        "silver": lambda: stages.cleanse_deliveries(
            spark, deliveries, lake.bronze, lake.silver, as_of
        ),
        "quality": lambda: stages.check_silver(
            read_silver_tables(),
            rules,
            entities,
            lake.log,
            lake.report,
            as_of=as_of,
            run_id=run_id,
            use_rule_sql=use_rule_sql,
        ),
        "warehouse": lambda: stages.load_warehouse(
            spark, warehouse, read_bronze_tables(), read_silver_tables(), lake.report
        ),
        "gold": lambda: stages.build_gold(
            spark,
            warehouse,
            read_silver_tables(),
            open_current_log(spark, lake.log).read(),
        ),
    }

    progress = _read_progress_marker(spark, lake)
    fingerprint = (
        deliveries.fingerprint(spark)
        if start_at in (None, STAGES[0])
        else progress.get("files")
    )
    run_metadata = {
        "run_id": run_id,
        "as_of": to_utc(as_of).isoformat(),
        "files": fingerprint,
    }
    can_resume = (
        run_metadata.items() <= progress.items() and progress["stage"] in STAGES
    )
    start_stage = start_at or (progress["stage"] if can_resume else STAGES[0])
    if start_stage not in STAGES:
        raise ValueError(
            f"there is no stage {start_stage!r}; the stages are {', '.join(STAGES)}"
        )
    # Missing input would be read as zero rows and overwrite valid tables with empty ones.
    if start_stage == STAGES[0] and not folders.exists(spark, deliveries.root):
        raise FileNotFoundError(f"there are no deliveries at {deliveries.root}")
    if start_stage != STAGES[0] and (
        progress.get("stage", STAGES[0]) == STAGES[0]
        or not folders.exists(spark, lake.silver)
    ):
        raise FileNotFoundError(
            f"cannot start at the stage {start_stage} without complete silver tables in {output}"
        )
    for stage in STAGES[STAGES.index(start_stage) :]:
        logger.info("run %s: stage %s", run_id, stage)
        folders.write_note(
            spark, lake.progress, json.dumps(run_metadata | {"stage": stage})
        )
        stage_runners[stage]()
    folders.write_note(
        spark, lake.progress, json.dumps(run_metadata | {"stage": "finished"})
    )
    return warehouse.table(stages.DASHBOARD_TABLE)


def medallion_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str = RUN_ID,
    start_at: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the deliveries in `data_dir` and return the stored group dashboard."""
    config = (read_rules(spark, data_dir), read_table(spark, data_dir, "entities"))
    deliveries = ExportedTableSource(data_dir)
    output = output or new_output_path(spark, "lake")
    return run_medallion(
        spark,
        deliveries,
        output,
        *config,
        as_of=as_of,
        run_id=run_id,
        start_at=start_at,
    )


def _read_progress_marker(spark: SparkSession, lake: LakePaths) -> dict[str, str]:
    """Return the saved progress, or an empty dict if the marker is missing or was truncated by an interrupted write."""
    marker_json = folders.read_marker(spark, lake.progress) or ""
    return json.loads(marker_json) if marker_json.endswith("}") else {}
