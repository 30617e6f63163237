"""Tree aggregation of fixed-size per-task arrays, such as the sufficient statistics for fitting a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from lakegrade.llm.arrays import to_binary_array

_ELEMENTS_PER_CHUNK = 2**13
_TREE_FAN_IN = 1024


def reduce_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Fold each task's batches into a zero-initialised array with `accumulate`, then merge the arrays with `combine`.

    The arrays are split into chunks and merged in a two-level tree, so the client collects a single array regardless
    of the number of tasks.
    """
    num_elements = prod(shape)
    offsets = np.append(np.arange(0, num_elements, _ELEMENTS_PER_CHUNK), num_elements)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(acc, batch)
        if acc.any():
            yield pa.record_batch(
                {
                    "strip": np.arange(len(offsets) - 1),
                    "cells": to_binary_array(acc, offsets),
                }
            )

    def merge_chunks(group: pa.Table) -> pa.Table:
        merged = combine.reduce(
            [
                np.frombuffer(chunk.as_buffer(), dtype)
                for chunk in group.sort_by("task")["cells"]
            ]
        )
        first_task = min(group["task"].to_pylist())
        return pa.table(
            {
                "strip": group["strip"][:1],
                "cells": [merged.tobytes()],
                "task": [first_task],
            }
        )

    chunks = df.mapInArrow(aggregate_partition, "strip long, cells binary").withColumn(
        "task", spark_partition_id().cast("long")
    )
    task_group = floor(col("task") / _TREE_FAN_IN).alias("branch")
    for keys in (["strip", task_group], ["strip"]):
        chunks = chunks.groupBy(*keys).applyInArrow(
            merge_chunks, "strip long, cells binary, task long"
        )
    result_bytes = b"".join(chunks.toArrow().sort_by("strip")["cells"].to_pylist())
    return (
        np.frombuffer(result_bytes, dtype).reshape(shape)
        if result_bytes
        else np.zeros(shape, dtype)
    )
