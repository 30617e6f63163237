"""A merge-on-read Parquet table, bucketed by key hash, whose upsert cost is roughly proportional to the batch size."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import count
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakegrade.operators.frames import (
    MAX_BROADCAST_ROWS,
    parse_schema,
    broadcast_if_small,
    create_literal_df,
)
from lakegrade.operators.skew import join_null_safe, get_latest_records
from lakegrade.sources import folders
from lakegrade.sources.parquet import read_parquet, write_partitions

DELETED = "_deleted"

# Maps each bucket to its layers as [slot, row count] pairs, oldest first.
Layers = Mapping[int, list[list[int]]]

_METADATA_SCHEMA = f"{DELETED} boolean, _write string, _slot int, _bucket int"
_GROWN = 0.25


class KeyedTable:
    """A single-writer keyed table with atomic writes.

    Each bucket has a base layer followed by delta layers, each in its own directory. A write goes to unused directories
    and then commits them to a manifest. Once a bucket exceeds `max_batches` layers, its deltas are compacted into one
    layer, or into the base if they have reached a quarter of its row count. `bucket_by` is a subset of `keys` and
    defaults to all of them. `buckets` defaults to the cluster's default parallelism and is fixed at table creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        max_batches: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = parse_schema(schema)
        self.keys = list(keys)
        self.buckets = (
            self._note().get("buckets")
            or buckets
            or spark.sparkContext.defaultParallelism
        )
        self.max_batches = max_batches
        self._bucket = (
            pmod(xxhash64(*bucket_by or keys), lit(self.buckets))
            .cast("int")
            .alias("_bucket")
        )

    def version(self) -> str:
        """Return the version string, which changes with every write. Later versions sort after earlier ones."""
        return self._state()[0]

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, which stays readable until the second subsequent write.

        If `around` is given, scan only the buckets that its rows hash to.
        """
        _, layers = self._state()
        if around is not None:
            layers = {
                bucket: layers.get(bucket, [])
                for (bucket,) in around.select(self._bucket).distinct().collect()
            }
        return self._merged(layers).filter(~col(DELETED)).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, onto={})

    def upsert(self, changes_df: DataFrame, *, from_stream: bool = False) -> None:
        """Upsert a batch containing at most one row per key. A row with `_deleted` set to true deletes its key.

        With `from_stream`, rows are counted during the write instead of being read back. This requires a dedicated
        session, as a streaming query has: after an `Observation`, Spark 4.1 cannot serialise the session, which breaks
        some `pyspark.ml` models.
        """
        layers = self._write(changes_df, onto=self._state()[1], observe=from_stream)
        if to_compact := {
            bucket: stack
            for bucket, stack in layers.items()
            if len(stack) > self.max_batches
        }:
            retained_bases = {
                b: stack[:1]
                for b, stack in to_compact.items()
                if sum(n for _, n in stack[1:]) < _GROWN * stack[0][1]
            }
            compacted_df = self._merged(
                {b: stack[b in retained_bases :] for b, stack in to_compact.items()}
            )
            base_layers = {
                bucket: retained_bases.get(bucket, []) for bucket in to_compact
            }
            self._write(
                compacted_df.filter(
                    ~col(DELETED) | col("_bucket").isin(*retained_bases)
                ),
                onto={**layers, **base_layers},
            )

    def _note(self) -> dict:
        """Read the latest complete manifest. Writes alternate between two files, so one survives a partial write."""
        manifests = [
            folders.read_marker(self.spark, f"{self.path}/_layers-{i}") or ""
            for i in (0, 1)
        ]
        return max(
            (json.loads(raw) for raw in manifests if raw.endswith("}")),
            key=itemgetter("version"),
            default={},
        )

    def _state(self) -> tuple[str, Layers]:
        manifest = self._note()
        return manifest.get("version", "0-"), dict(manifest.get("layers", []))

    def _write(self, df: DataFrame, onto: Layers, *, observe: bool = False) -> Layers:
        """Write `df` as a new layer on top of `onto`, then commit and return the resulting layers."""
        version, layers = self._state()
        version_no = int(version.partition("-")[0]) + 1
        version = f"{version_no:012}-{uuid4().hex[:8]}"
        free_slots = [
            next(s for s in count() if s not in dict(layers.get(b, [])))
            for b in range(self.buckets)
        ]
        is_deleted = (col(DELETED) if DELETED in df.columns else lit(False)).alias(
            DELETED
        )
        versioned_df = df.select(
            *self.schema.names, is_deleted, lit(version).alias("_write"), self._bucket
        )
        output_df = versioned_df.withColumn(
            "_slot", expr(f"array({', '.join(map(str, free_slots))})[_bucket]")
        )
        output_df = output_df.hint("rebalance", "_bucket")
        if observe:
            row_counts = self._store_and_count(output_df)
        else:
            write_partitions(output_df, self.path, "_slot", "_bucket", keep_others=True)
            written_df = self._scan(
                {b: [[s, 0]] for b, s in enumerate(free_slots)}
            ).filter(col("_write") == version)
            row_counts = dict(written_df.groupBy("_bucket").count().collect())

        updated_layers = {
            b: [*onto.get(b, []), [free_slots[b], row_count]]
            for b, row_count in row_counts.items()
        }
        new_layers = {**onto, **updated_layers}
        manifest = json.dumps(
            {
                "version": version,
                "buckets": self.buckets,
                "layers": [*new_layers.items()],
            }
        )
        folders.write_note(
            self.spark, f"{self.path}/_layers-{version_no % 2}", manifest
        )
        return new_layers

    def _store_and_count(self, df: DataFrame) -> dict[int, int]:
        """Write `df` to its partitions and return the row count per bucket."""
        # Tracking every bucket makes approx_top_k exact, and its per-row cost does not grow with the bucket count.
        row_counts = expr(
            f"map_from_entries(approx_top_k(_bucket, {self.buckets}, {self.buckets}))"
        )
        observation = Observation()
        observed_df = df.observe(
            observation,
            collect_set("_bucket").alias("buckets"),
            row_counts.alias("sizes"),
        )
        write_partitions(observed_df, self.path, "_slot", "_bucket", keep_others=True)
        metrics = observation.get
        return {bucket: metrics["sizes"][bucket] for bucket in metrics["buckets"]}

    def _merged(self, layers: Layers) -> DataFrame:
        to_merge = {bucket: stack for bucket, stack in layers.items() if len(stack) > 1}
        base_only_df = self._scan(
            {
                bucket: stack
                for bucket, stack in layers.items()
                if bucket not in to_merge
            }
        )
        if not to_merge:
            return base_only_df
        base_df = self._scan({bucket: stack[:1] for bucket, stack in to_merge.items()})
        deltas_df = self._scan(
            {bucket: stack[1:] for bucket, stack in to_merge.items()}
        )
        changed_keys_df = deltas_df.select(*self.keys)
        if (
            sum(row_count for stack in to_merge.values() for _, row_count in stack[1:])
            <= MAX_BROADCAST_ROWS
        ):
            changed_keys_df = broadcast_if_small(changed_keys_df)
        unchanged_df = join_null_safe(base_df, changed_keys_df, self.keys, "left_anti")
        return base_only_df.union(unchanged_df).union(
            get_latest_records(deltas_df, self.keys, ["_write"])
        )

    def _scan(self, layers: Layers) -> DataFrame:
        schema = StructType(self.schema.fields + parse_schema(_METADATA_SCHEMA).fields)
        layer_ids = ", ".join(
            str(slot * self.buckets + b)
            for b, stack in layers.items()
            for slot, _ in stack
        )
        if not layer_ids:
            return create_literal_df(self.spark, [], schema)
        return read_parquet(self.spark, self.path, schema).filter(
            f"_slot * {self.buckets} + _bucket IN ({layer_ids})"
        )
