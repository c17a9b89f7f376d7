"""A versioned Parquet table with atomic multi-partition overwrites."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linguapath.folders import entries
from linguapath.operators.rows import union_all
from linguapath.sinks.commits import CommitConflict, CommitLog
from linguapath.sinks.tables import create_empty_df


class Snapshot(NamedTuple):
    """A mapping of partition values to subfolders, plus the labels accumulated from commits."""

    partitions: dict[str, str]
    labels: list[str]


class SnapshotTable:
    """A table in ``folder`` with snapshot history, partitioned by a date or numeric column.

    A commit writes only the partitions it changes and shares the rest with the previous snapshot.
    Files are immutable, so a DataFrame returned by ``read`` stays valid after later commits.
    Any pre-existing Hive-style partitions in the folder form snapshot 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_column: str,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._column = partition_column
        self.log = CommitLog(spark, folder)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot metadata for ``version``, defaulting to the latest."""
        version = self.log.latest() if version is None else version
        return (
            Snapshot(**self.log.entry(version))
            if version
            else Snapshot(self._found_in("."), [])
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        paths_by_base = defaultdict(list)
        for value, subfolder in self.snapshot(version).partitions.items():
            base = f"{self._folder}/{subfolder}"
            paths_by_base[base].append(f"{base}/{self._column}={value}")
        if not paths_by_base:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema)
        dfs = (
            reader.option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        )
        return union_all(dfs).select(*self._schema.names)

    def replace(self, rows: DataFrame, partition_values: Iterable[object]) -> int:
        """Replace the given partitions with ``rows`` and return the new snapshot version."""
        with self.log.draft() as staging_dir:
            self.write(staging_dir, rows)
            return self.commit(staging_dir, partition_values)

    def overwrite(self, rows: DataFrame) -> int:
        """Replace all partitions with ``rows`` and return the new snapshot version."""
        with self.log.draft() as staging_dir:
            self.write(staging_dir, rows)
            new_snapshot = Snapshot(
                dict(sorted(self._found_in(staging_dir).items())), []
            )
            return self.log.commit(
                self.log.latest(), new_snapshot._asdict(), staging_dir
            )

    def write(self, staging_dir: str, rows: DataFrame) -> None:
        """Write ``rows`` to a staging subfolder, where they stay invisible until committed."""
        rows.write.mode("append").partitionBy(self._column).parquet(
            f"{self._folder}/{staging_dir}"
        )

    def commit(
        self, staging_dir: str, partition_values: Iterable[object], *labels: str
    ) -> int:
        """Replace the given partitions with their staged data, dropping those that have none.

        On a commit conflict, the change is retried on top of the latest snapshot.
        """
        partition_values, staged = set(map(str, partition_values)), self._found_in(
            staging_dir
        )
        while True:
            version = self.log.latest()
            base = self.snapshot(version)
            partitions = {
                value: path
                for value, path in base.partitions.items()
                if value not in partition_values
            }
            partitions |= {
                value: path
                for value, path in staged.items()
                if value in partition_values
            }
            new_snapshot = Snapshot(
                dict(sorted(partitions.items())), sorted({*base.labels, *labels})
            )
            with suppress(CommitConflict):
                return self.log.commit(version, new_snapshot._asdict(), staging_dir)

    def restore(self, version: int) -> int:
        """Commit an earlier snapshot as the latest, without copying data or losing history."""
        return self.log.commit(self.log.latest(), self.snapshot(version)._asdict())

    def _found_in(self, subfolder: str) -> dict[str, str]:
        names = entries(self._spark, f"{self._folder}/{subfolder}")
        prefix = f"{self._column}="
        return {
            name.removeprefix(prefix): subfolder
            for name in names
            if name.startswith(prefix)
        }
