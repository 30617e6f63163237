"""Ingest the CSV files delivered by source entities into a bronze table, parsing them only once.

A delivery is `<entity>/<domain>.csv` or a directory `<entity>/<domain>`, for any entity name. Columns are matched by
name against each file's header: order does not matter, unknown columns are stored separately and missing ones are
null. A record with more fields than its header may be misaligned in any field, so it is quarantined and reported.
"""

from __future__ import annotations

import csv
import io
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from lakegrade.concurrency import map_concurrently_to_dict, run_concurrently
from lakegrade.domains import DOMAINS, Domain
from lakegrade.functions.text import null_if_in
from lakegrade.operators.frames import parse_schema, create_literal_df, union_all
from lakegrade.sources import folders
from lakegrade.sources.csv_folders import (
    HIVE_DEFAULT_PARTITION,
    ENTITY_PREFIX,
    csv_reader,
    stage_deliveries,
)
from lakegrade.sources.parquet import read_parquet
from lakegrade.sources.raw_files import cell_count
from lakegrade.sources.tables import read_bronze, repartition_scan
from lakegrade.workspace import ScratchDirectory

_RESCUED_DATA_SCHEMA = (
    "unknown_cells map<string, string>, overlong struct<file: string, record: string>"
)
_HEADER_BYTES = 4096

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliverySource:
    """A directory of CSV deliveries and its parsing options.

    If `numbered` is false, files have no `row_id` column and IDs are generated in increasing order within each file.
    Values in `null_markers` become null. Each file is parsed by a single task unless `line_breaks` is false, which
    requires that no field contains a line break.
    """

    root: str
    numbered: bool = True
    null_markers: Sequence[str] = ()
    line_breaks: bool = True

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes whenever a delivered file changes."""
        return folders.fingerprint(spark, self._paths(spark, *DOMAINS))

    def take_in(self, spark: SparkSession, domain: Domain, path: str) -> DataFrame:
        """Ingest all deliveries for a domain, overwriting the table at `path`, and return its bronze rows."""
        files_by_header = _group_files_by_header(spark, self._paths(spark, domain))
        parsed_dfs = [
            self._parse(spark, domain, header, files)
            for header, files in files_by_header.items()
        ]
        records_df = union_all(
            parsed_dfs or [create_literal_df(spark, [], _stored_schema(domain))]
        )
        if not self.numbered:
            records_df = records_df.withColumn("row_id", monotonically_increasing_id())
        records_df.write.parquet(path, "overwrite")
        bronze_df, overlong_count = run_concurrently(
            spark,
            lambda: read_ingested_bronze(spark, path, domain),
            lambda: read_overlong_records(spark, path, domain).count(),
        )
        if overlong_count:
            logger.warning(
                "%d overlong %s records are set aside in %s",
                overlong_count,
                domain.name,
                path,
            )
        return bronze_df

    def _paths(self, spark: SparkSession, *domains: Domain) -> list[str]:
        names = ",".join(
            f"{domain.name},{domain.name}.csv,domain={domain.name}"
            for domain in domains
        )
        if hidden_files := folders.glob_paths(
            spark, self.root, f"*/{{{names}}}/[._]*.csv"
        ):
            raise ValueError(
                f"Spark cannot read {hidden_files[0]}; its name must not start with '_' or '.'"
            )
        return folders.glob_paths(spark, self.root, f"*/{{{names}}}")

    def _parse(
        self,
        spark: SparkSession,
        domain: Domain,
        header: Sequence[str],
        files: list[str],
    ) -> DataFrame:
        if self.numbered and "row_id" not in header:
            raise ValueError(f"{files[0]} has no column row_id")
        schema = ", ".join(
            [*(f"cell{i} string" for i in range(len(header))), "irregular string"]
        )
        options = {
            "multiLine": self.line_breaks,
            "columnNameOfCorruptRecord": "irregular",
            "recursiveFileLookup": True,
        }
        records_df = (
            csv_reader(spark, schema)
            .options(**options)
            .csv([*map(folders.literal, files)])
        )

        # Store every field: with column pruning, Spark does not detect records with the wrong field count.
        names = [
            name if header.index(name) == i else f"{name} ({i + 1})"
            for i, name in enumerate(header)
        ]
        cells = {name: col(f"cell{i}") for i, name in enumerate(names)}
        row_id = (cells.pop("row_id") if self.numbered else lit(None)).cast("long")
        null_col = lit(None).cast("string")
        known_cols = [
            null_if_in(cells.pop(name, null_col), self.null_markers).alias(name)
            for name in domain.columns
        ]
        unknown_cells = create_map(
            *[part for name, cell in cells.items() for part in (lit(name), cell)]
        )
        corrupt_record = struct(
            col("_metadata.file_path").alias("file"), col("irregular").alias("record")
        )
        overlong = when(cell_count(col("irregular")) > len(header), corrupt_record)

        entity_depth = folders.qualify_path(spark, self.root).rstrip("/").count("/") + 2
        entity_dir = substring_index(
            substring_index("_metadata.file_path", "/", entity_depth), "/", -1
        )
        columns = (row_id, entity_dir, *known_cols, unknown_cells, overlong)
        return _decode_entity_name(
            records_df.select(*columns).toDF(*_stored_schema(domain).names)
        )


class ExportedTableSource(DeliverySource):
    """Delivery source that exports the bronze tables in `root` to temporary CSV files and ingests those."""

    def fingerprint(self, spark: SparkSession) -> str:
        return folders.fingerprint(
            spark, [f"{self.root}/bronze_{domain.name}.parquet" for domain in DOMAINS]
        )

    def take_in(self, spark: SparkSession, domain: Domain, path: str) -> DataFrame:
        with ScratchDirectory(spark, "deliveries") as scratch:
            staging_dir = stage_deliveries(
                read_bronze(spark, self.root, domain), domain, scratch
            )
            return DeliverySource(staging_dir).take_in(spark, domain, path)


def read_ingested_bronze(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Read the bronze rows ingested at `path`, excluding quarantined records."""
    stored_df = repartition_scan(read_parquet(spark, path, _stored_schema(domain)))
    return stored_df.filter(isnull("overlong")).select(*domain.bronze_schema.names)


def read_overlong_records(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Read the quarantined records at `path` as `source_entity`, `file` and the raw `record`."""
    stored_df = read_parquet(spark, path, _stored_schema(domain))
    return stored_df.filter(isnotnull("overlong.file")).select(
        "source_entity", "overlong.*"
    )


def _stored_schema(domain: Domain) -> StructType:
    return StructType(
        domain.bronze_schema.fields + parse_schema(_RESCUED_DATA_SCHEMA).fields
    )


def _group_files_by_header(
    spark: SparkSession, paths: list[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header to be read together. Like listing, this costs one request per file and reads no records."""
    files = (
        [*map(unquote, folders.list_files(spark, paths).inputFiles())] if paths else []
    )
    groups = defaultdict(list)
    for file, header in map_concurrently_to_dict(
        spark, files, partial(_read_header, spark)
    ).items():
        if header:
            groups[header].append(file)
    return dict.fromkeys(groups, paths) if len(groups) == 1 else groups


def _read_header(
    spark: SparkSession, file: str, size: int = _HEADER_BYTES
) -> tuple[str, ...]:
    first_bytes = folders.read_first_bytes(spark, file, size)
    buffer = io.StringIO(first_bytes.decode("utf-8-sig", "replace"), newline="")
    header = next(filter(None, csv.reader(buffer)), ())
    return (
        tuple(header)
        if buffer.read(1) or len(first_bytes) < size
        else _read_header(spark, file, 4 * size)
    )


def _decode_entity_name(df: DataFrame) -> DataFrame:
    """Decode the entity name from a file URI segment. Only Spark partition directories are URL-encoded twice."""
    name = col("source_entity")
    decoded = when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
    partition_value = when(name == ENTITY_PREFIX + HIVE_DEFAULT_PARTITION, "").when(
        name.startswith(ENTITY_PREFIX), substr(decoded, lit(len(ENTITY_PREFIX) + 1))
    )
    return df.withColumn("source_entity", decoded).withColumn(
        "source_entity", partition_value.otherwise(name)
    )
