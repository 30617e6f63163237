"""Find LSH band buckets with more than one node. Singleton buckets, the vast majority, are never exploded into rows."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakegrade.llm.arrays import to_binary_array, mix64, run_start_mask
from lakegrade.operators.skew import get_shuffle_partitions

_MEMBERS_PER_BATCH = 2**18
_MEMBER_DTYPE = np.dtype(
    [("node", "<i8"), ("n_shingles", "<i4"), ("bucket", "<i8"), ("shared", "?")]
)


def find_shared_bucket_members(
    nodes: DataFrame, num_bands: int, batch_size: int = _MEMBERS_PER_BATCH
) -> DataFrame:
    """Return a (`node`, `n_shingles`, `bucket`) row for each bucket of a node's `sketch` that another node shares.

    `nodes` should be materialised. Members are shuffled as packed binary and partitioned by bucket hash range, with
    about `batch_size` per range. Each batch sends only one member per bucket to that bucket's range. The rest are
    already known to be shared, so they are salted across ranges to avoid skew from hot buckets.
    """
    num_ranges = max(
        ceil(nodes.count() * num_bands / batch_size), get_shuffle_partitions(nodes)
    )
    step = max(1, batch_size // num_bands)

    def partition_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), step):
                yield _partition_by_range(
                    _build_bucket_members(batch[start : start + step], num_bands),
                    num_ranges,
                )

    def filter_shared_members(group: pa.Table) -> pa.Table:
        members = np.frombuffer(b"".join(group["members"].to_pylist()), _MEMBER_DTYPE)
        shared = members[members["shared"] | _duplicate_mask(members["bucket"])]
        return pa.table(
            {
                name: shared[name].astype(np.int64)
                for name in ("node", "n_shingles", "bucket")
            }
        )

    packed = nodes.select("node", "n_shingles", "sketch").mapInArrow(
        partition_members, "range long, members binary"
    )
    return packed.groupBy("range").applyInArrow(
        filter_shared_members, "node long, n_shingles long, bucket long"
    )


def _build_bucket_members(nodes: pa.RecordBatch, num_bands: int) -> np.ndarray:
    band_values = np.frombuffer(
        b"".join(nodes["sketch"].to_pylist()), np.uint64
    ).reshape(-1, num_bands)
    members = np.zeros(band_values.shape, _MEMBER_DTYPE)
    members["bucket"] = mix64(
        mix64(band_values) + np.arange(num_bands, dtype=np.uint64)
    ).view(np.int64)
    for name in ("node", "n_shingles"):
        members[name] = nodes[name].to_numpy()[:, None]
    return members.ravel()


def _partition_by_range(members: np.ndarray, num_ranges: int) -> pa.RecordBatch:
    members["shared"] = needs_salt = _duplicate_mask(members["bucket"])
    duplicate_indices = np.flatnonzero(needs_salt)
    needs_salt[
        duplicate_indices[
            np.unique(members["bucket"][duplicate_indices], return_index=True)[1]
        ]
    ] = False
    partition_hashes = mix64(
        (members["bucket"] + needs_salt * members["node"]).view(np.uint64)
    )
    range_ids = ((partition_hashes >> 32) * num_ranges >> 32).astype(
        np.min_scalar_type(num_ranges)
    )
    order = np.argsort(range_ids, kind="stable")
    range_ids = range_ids[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(range_ids))
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "members": to_binary_array(members.take(order), offsets),
        }
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks every occurrence of a duplicated value."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_positions]] = is_duplicate[
        order[repeat_positions - 1]
    ] = True
    return is_duplicate
