"""Crash-safe, in-place partition rewrites using a write-ahead journal."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linguapath.folders import create_marker, entries
from linguapath.sinks.tables import materialize_table, read_table, replace_partitions


class JournaledTable:
    """A partitioned table that fully stages new partitions before swapping them in.

    ``_journal/rows`` holds the rows of the latest rewrite, and ``_journal/steps/N`` records the
    progress of the Nth rewrite. Neither is visible to readers of the table's folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = partition_column
        self._rows = f"{path}/_journal/rows"
        self._steps = f"{path}/_journal/steps"

    def read(self) -> DataFrame:
        """Complete any interrupted rewrite, then read the table."""
        self._finish(self._step())
        return read_table(self._spark, self._path, self._schema)

    def rewrite(self, df: DataFrame, partition_values: Iterable[date | int]) -> None:
        """Replace the given partitions with ``df``, which may be derived from ``read``."""
        self._finish(self._step())
        step_path = self._step(ahead=1)
        materialize_table(df, self._rows)
        for marker in (*(f"partitions/{value}" for value in partition_values), "ready"):
            create_marker(self._spark, f"{step_path}/{marker}")
        self._finish(step_path)

    def _step(self, ahead: int = 0) -> str:
        latest_step = max(map(int, entries(self._spark, self._steps)), default=0)
        return f"{self._steps}/{latest_step + ahead:06d}"

    def _finish(self, step_path: str) -> None:
        markers = set(entries(self._spark, step_path))
        if "ready" in markers and "swapped" not in markers:
            staged_df = read_table(self._spark, self._rows, self._schema)
            partition_values = entries(self._spark, f"{step_path}/partitions")
            replace_partitions(staged_df, self._path, self._column, partition_values)
            create_marker(self._spark, f"{step_path}/swapped")
