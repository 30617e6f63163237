"""Python worker utilities for broadcasting models, limiting Arrow batch sizes and releasing memory."""

from __future__ import annotations

import ctypes
import pickle
import sys
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model via cloudpickle. Plain pickle only references its class, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With text, batches reach that limit, and both the JVM and Python then hold
    several buffers of that size per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
