"""Count the shingles unique to each set, which gives an upper bound on its similarity to any other set."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrade.llm.arrays import to_binary_array, run_start_mask, count_values

_SHINGLES_PER_RANGE = 2**20
_MULTIPLE_OWNERS = 0


def count_private_shingles(sets: DataFrame, most_shingles: int) -> DataFrame:
    """Return the number of shingles unique to each `set` as `private`, omitting sets that have none.

    `most_shingles` is an upper bound on the total number of `shingles` across all sets. Shingles are partitioned by
    hash range and deduplicated within each batch before the shuffle.
    """
    num_ranges = ceil(most_shingles / _SHINGLES_PER_RANGE)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_arrays = _unpack_binaries(batch["shingles"], np.uint64)
            owners = np.repeat(
                batch["set"].to_numpy(), [len(array) for array in shingle_arrays]
            )
            shingles, owners = _find_unique_owners(
                np.concatenate(shingle_arrays), owners
            )
            range_ids = ((shingles >> 32) * num_ranges >> 32).astype(np.int64)
            offsets = np.append(
                np.flatnonzero(run_start_mask(range_ids)), len(range_ids)
            )
            columns = {
                "shingles": to_binary_array(shingles, offsets),
                "holders": to_binary_array(owners, offsets),
            }
            yield pa.record_batch({"range": range_ids[offsets[:-1]], **columns})

    def count_in_range(group: pa.Table) -> pa.Table:
        shingles = np.concatenate(_unpack_binaries(group["shingles"], np.uint64))
        _, owners = _find_unique_owners(
            shingles, np.concatenate(_unpack_binaries(group["holders"], np.int64))
        )
        return pa.table(
            list(count_values(owners[owners != _MULTIPLE_OWNERS])), ["set", "private"]
        )

    packed = sets.select("set", "shingles").mapInArrow(
        partition_shingles, "range long, shingles binary, holders binary"
    )
    counts = packed.groupBy("range").applyInArrow(
        count_in_range, "set long, private long"
    )
    return counts.groupBy("set").agg(F.sum("private").alias("private"))


def _unpack_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: type
) -> list[np.ndarray]:
    return [np.frombuffer(buffer, dtype) for buffer in binaries.to_pylist()]


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS)
