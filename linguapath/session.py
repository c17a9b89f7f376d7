"""Spark session setup, scoped configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and storage use; job results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Together, the five reports exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("linguapath")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    at_once: int | None = None,
) -> Iterator[list[Future[Result]]]:
    """Submit an independent Spark action per item to a thread pool to make use of idle cores.

    Yields the futures in the order of ``items``. Exiting the ``with`` block waits for all of them.
    """
    with ThreadPoolExecutor(at_once or max(len(items), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run the actions concurrently and return their results. Errors propagate after all finish."""
    with started(spark, action, items, at_once) as futures:
        return [future.result() for future in futures]
