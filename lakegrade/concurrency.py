"""Submit independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

Building a wide query plan also mostly blocks on the JVM, so the plans for the three domains are built concurrently too.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_ERRORS = (PySparkException, Py4JJavaError)
MAX_CONCURRENT_ACTIONS = 8

logger = logging.getLogger(__name__)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently in the caller's job group. Raise the first error after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def map_concurrently_to_dict(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `action` to each item concurrently and return the results keyed by item."""
    return dict(zip(items, map_concurrently(spark, action, items)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def run_all_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> dict[str, str]:
    """Run every step even if others fail, and return the error messages keyed by failed step name."""

    def run_step(name: str) -> str | None:
        try:
            steps[name]()
        except Exception as error:
            logger.error("%s failed: %s", name, summarize_error(error))
            return summarize_error(error)
        return None

    return {
        name: message
        for name, message in map_concurrently_to_dict(spark, steps, run_step).items()
        if message is not None
    }


def run_with_failure_isolation(
    items: Sequence[Item], action: Callable[[Sequence[Item]], Result]
) -> tuple[list[Result], dict[Item, Exception]]:
    """Run `action` on all items as one batch. On a Spark error, bisect recursively to isolate the failing items.

    Return the results of the successful batches and the error for each failed item.
    """
    try:
        return [action(items)] if items else [], {}
    except SPARK_ERRORS as error:
        if len(items) == 1:
            return [], {items[0]: error}
    (even_results, even_errors), (odd_results, odd_errors) = (
        run_with_failure_isolation(half, action) for half in (items[::2], items[1::2])
    )
    return even_results + odd_results, even_errors | odd_errors


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, without the query plan or stack trace that Spark appends."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or "").strip().split("\n")[0] or type(error).__name__
