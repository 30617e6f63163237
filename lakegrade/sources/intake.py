"""Incremental, exactly-once ingestion of files from a landing directory into bronze and silver."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring_index
from pyspark.sql.types import StructType

from lakegrade.concurrency import run_concurrently
from lakegrade.domains import SOURCE_ENTITY_COLUMN, Domain
from lakegrade.functions.exact import money_sum
from lakegrade.functions.flags import marks_defect
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.frames import parse_schema, create_literal_df
from lakegrade.sources import folders
from lakegrade.sources.parquet import (
    read_parquet,
    store,
    store_by_entity,
    write_partitions,
)
from lakegrade.sources.raw_files import (
    records_to_bronze,
    get_overlong_records,
    read_files,
    split_records,
)
from lakegrade.workspace import ScratchDirectory

LEDGER_SCHEMA = "path string, source_entity string, nb_rows bigint, nb_flagged bigint, nb_rejected bigint, total_eur double"
_TABLES = ("bronze", "silver", "rejected", "ledger")


class Intake:
    """Incremental loader that appends to a domain's `bronze`, `silver`, `rejected` and `ledger` tables.

    Each load writes its own partition in every table and becomes visible only after its commit marker is written last.
    An interrupted load stays invisible; the next reuses its number, reloads its files and overwrites its partitions.
    Duplicate customers are flagged only within a single load.
    """

    def __init__(self, spark: SparkSession, root: str, domain: Domain):
        self.spark = spark
        self.root = root
        self.domain = domain

    def load(self, landing: DataFrame | str, as_of: datetime) -> None:
        """Ingest files not yet in the ledger, from a directory or a DataFrame of `path` and `content`."""
        load_no = self._last_load() + 1
        loaded_paths_df = self.ledger().select("path")
        if isinstance(landing, str):
            files_df = read_files(self.spark, landing, skip=loaded_paths_df)
        else:
            files_df = landing.join(loaded_paths_df, "path", "left_anti")

        with ScratchDirectory(self.spark, "intake") as scratch:
            records_df = scratch.store(split_records(files_df))
            if records_df.isEmpty():
                return
            output_paths = {
                name: f"{self.root}/{name}/load_no={load_no}" for name in _TABLES
            }
            bronze_df = records_to_bronze(records_df, self.domain.columns)
            silver_df, rejected_df, _ = run_concurrently(
                self.spark,
                lambda: store_by_entity(
                    to_silver(bronze_df, self.domain, as_of), output_paths["silver"]
                ),
                lambda: store(
                    get_overlong_records(records_df), output_paths["rejected"]
                ),
                lambda: write_partitions(
                    bronze_df, output_paths["bronze"], "source_entity"
                ),
            )
            store(
                self._entries(records_df, silver_df, rejected_df),
                output_paths["ledger"],
            )
        folders.write_note(self.spark, f"{self.root}/_loads/{load_no}")

    def ledger(self) -> DataFrame:
        """Return the load statistics and `load_no` of each ingested file."""
        return self._read("ledger", parse_schema(LEDGER_SCHEMA))

    def bronze(self) -> DataFrame:
        """Return the accepted records from all committed loads, with `path`, `record_no` and `load_no`."""
        return self._read("bronze", self._no_bronze().schema).fillna(
            {"source_entity": ""}
        )

    def silver(self) -> DataFrame:
        """Return the cleansed records from all committed loads."""
        schema = to_silver(self._no_bronze(), self.domain, datetime(2000, 1, 1)).schema
        return self._read("silver", schema).fillna({SOURCE_ENTITY_COLUMN: ""})

    def rejected(self) -> DataFrame:
        """Return the raw records rejected for having too many fields, from all committed loads."""
        return self._read("rejected", get_overlong_records(self._no_records()).schema)

    def _entries(
        self, records_df: DataFrame, silver_df: DataFrame, rejected_df: DataFrame
    ) -> DataFrame:
        is_flagged = reduce(or_, map(marks_defect, self.domain.flags)).alias("flagged")
        combined_df = (
            records_df.filter("record_no IS NULL")
            .select("path")
            .unionByName(
                silver_df.select("path", is_flagged, self.domain.amount_eur),
                allowMissingColumns=True,
            )
            .unionByName(
                rejected_df.select("path", "record_no"), allowMissingColumns=True
            )
        )
        return combined_df.groupBy(
            "path", substring_index("path", "/", 1).alias("source_entity")
        ).agg(
            count("flagged").alias("nb_rows"),
            count_if("flagged").alias("nb_flagged"),
            count("record_no").alias("nb_rejected"),
            money_sum(col(self.domain.amount_eur)).alias("total_eur"),
        )

    def _last_load(self) -> int:
        commit_markers = folders.glob_paths(self.spark, self.root, "_loads/*")
        return max(
            (int(marker.rpartition("/")[2]) for marker in commit_markers), default=0
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        stored_df = read_parquet(
            self.spark,
            f"{self.root}/{name}",
            StructType([*schema]).add("load_no", "integer"),
        )
        return stored_df.filter(col("load_no") <= self._last_load())

    def _no_records(self) -> DataFrame:
        return split_records(
            create_literal_df(self.spark, [], "path string, content string")
        )

    def _no_bronze(self) -> DataFrame:
        return records_to_bronze(self._no_records(), self.domain.columns)
