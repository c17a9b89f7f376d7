"""Versioned releases that pin all report tables to one completed run.

A run publishes its tables sequentially. Readers that need cross-table consistency use a release,
which references one snapshot per table and is committed only after the run has written them all.
A release can also be exposed as catalog tables for dashboards that are not snapshot-aware.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linguapath.folders import qualify_path
from linguapath.operators.rows import union_all
from linguapath.plans.report import Report
from linguapath.session import run_concurrently
from linguapath.sinks.commits import CommitLog
from linguapath.sinks.monthly import resolve_target_folder
from linguapath.sinks.served import ServingTable
from linguapath.sinks.tables import materialize_table


class ReleaseLog:
    """Release history of ``reports`` in a folder or ``catalog:DATABASE``. IDs start at 1."""

    def __init__(self, spark: SparkSession, target: str, reports: Sequence[Report]):
        self._spark, self._reports = spark, reports
        self._tables = {report.name: report.table(spark, target) for report in reports}
        self._folder = resolve_target_folder(spark, target)
        self._log = CommitLog(spark, f"{self._folder}/_runs")

    def latest(self) -> int:
        """Return the latest release ID, or 0 if no run has completed."""
        return self._log.latest()

    def add(self) -> int:
        """Commit a release of each report's current state. Other tables keep their snapshots."""
        release_id = self.latest()
        names = list(self._tables)
        snapshot_ids = run_concurrently(
            self._spark, lambda name: self._tables[name].freeze(), names
        )
        return self._log.commit(
            release_id, self._snapshots(release_id) | dict(zip(names, snapshot_ids))
        )

    def read(self, release_id: int | None = None) -> dict[str, DataFrame]:
        """Return the tables as of a release (the latest by default), keyed by name."""
        snapshots = self._snapshots(self.latest() if release_id is None else release_id)
        return {
            name: table.snapshots.read(snapshots.get(name, 0))
            for name, table in self._tables.items()
        }

    def serve(self, database: str) -> int:
        """Expose the latest release as tables in ``database`` and return its ID.

        Each table is swapped atomically, and only after all of them have been written. The trailing
        ``release`` column lets multi-table queries verify that they read the same release.
        """
        release_id = self.latest()
        if not release_id:
            raise ValueError(f"no run has finished in {self._folder}")
        serving_tables = {
            name: ServingTable(self._spark, database, name) for name in self._tables
        }
        folder = qualify_path(
            self._spark, f"{self._folder}/_served/{release_id:06d}_{uuid.uuid4().hex}"
        )
        tables = self.read(release_id)

        def copy_table(name: str) -> DataFrame:
            df = tables[name].withColumn("release", lit(release_id).cast("long"))
            return materialize_table(df.hint("rebalance"), f"{folder}/{name}")

        for name, df in zip(
            serving_tables,
            run_concurrently(self._spark, copy_table, list(serving_tables)),
        ):
            serving_tables[name].point_at(f"{folder}/{name}", like=df)
        return release_id

    def roll_back(self, release_id: int) -> int:
        """Restore the tables to a release, commit the result as a new release and return its ID.

        Tables that are not part of the given release are left unchanged.
        """
        snapshots = self._snapshots(release_id)
        for name, table in self._tables.items():
            if name in snapshots:
                table.restore(snapshots[name])
        return self.add()

    def measures(self) -> DataFrame:
        """Return all releases' measures as ``(release, report, month, label, measure, value)``."""
        measure_dfs = []
        for release_id in range(1, self.latest() + 1) or [0]:
            tables = self.read(release_id)
            release_col = lit(release_id).cast("long")
            for report in self._reports:
                df = tables[report.name].withColumn("release", release_col)
                measure_dfs.append(report.as_measures(df, "release"))
        return union_all(measure_dfs)

    def _snapshots(self, release_id: int) -> dict[str, int]:
        return self._log.entry(release_id) if release_id else {}
