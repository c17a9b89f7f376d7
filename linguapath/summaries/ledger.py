"""The manifest that records the contents and data paths of one summary store commit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from linguapath.folders import entries
from linguapath.operators.rows import is_in_values
from linguapath.sinks.tables import materialize_table, create_empty_df

# Increment this when the tables or their business rules change, to force every store to rebuild.
FORMAT = 2


class BatchRef(NamedTuple):
    """The batch holding the rows for a version or file, and a fingerprint of its source state."""

    batch: int
    stamp: int


def find_stale_ids(
    fingerprints: Mapping[int, int], refs: Mapping[int, BatchRef]
) -> set[int]:
    """Return the version or file IDs that are missing from ``refs`` or have a changed fingerprint."""
    return {
        key
        for key, fingerprint in fingerprints.items()
        if key not in refs or refs[key].stamp != fingerprint
    }


class SummaryManifest:
    """Track the processed source ``files``, the valid ``versions`` and their tables.

    Loaded from a commit log ``entry``. Starts empty if the entry is absent or has another format.
    """

    def __init__(self, spark: SparkSession, folder: str, entry: Mapping[str, Any]):
        entry = defaultdict(dict, entry if entry.get("format") == FORMAT else {})
        self._spark, self._folder = spark, folder
        self.files = {int(file): BatchRef(*ref) for file, ref in entry["files"].items()}
        self.versions = {
            int(version): BatchRef(*ref) for version, ref in entry["versions"].items()
        }
        self._paths = {table: dict(paths) for table, paths in entry["paths"].items()}
        self._schemas = dict(entry["schemas"])

    def entry(self) -> dict[str, Any]:
        """Serialise this manifest as a commit log entry."""
        refs = {"files": self.files, "versions": self.versions}
        return {
            "format": FORMAT,
            **refs,
            "paths": self._paths,
            "schemas": self._schemas,
        }

    @property
    def is_empty(self) -> bool:
        """Whether no table has been written yet."""
        return not self._schemas

    @property
    def next_batch(self) -> int:
        """The next batch ID, greater than every ID in use."""
        referenced_ids = (
            ref.batch for ref in (*self.files.values(), *self.versions.values())
        )
        stored_ids = (int(batch) for paths in self._paths.values() for batch in paths)
        return 1 + max((*referenced_ids, *stored_ids), default=0)

    @property
    def paths(self) -> set[str]:
        """The batch paths of all tables, relative to the store's folder."""
        return {path for paths in self._paths.values() for path in paths.values()}

    def add(self, batch: int, draft: str, table: str, df: DataFrame) -> DataFrame:
        """Write a batch of a table to a draft commit and return the materialised DataFrame."""
        path = f"{draft}/{table}"
        stored_df = materialize_table(
            df.withColumn("batch", lit(batch)), f"{self._folder}/{path}"
        )
        self._paths.setdefault(table, {})[str(batch)] = path
        self._schemas[table] = stored_df.schema.jsonValue()
        return stored_df.drop("batch")

    def regroup(
        self, draft: str, table: str, batches: Mapping[int, Collection[int]]
    ) -> None:
        """Repartition a table's rows into new ``batches`` of the given versions, in a single write."""
        refs = {
            version: self.versions[version]
            for ids in batches.values()
            for version in ids
        }
        batch_col = coalesce(
            *(
                when(is_in_values("audit_id", ids), batch)
                for batch, ids in batches.items()
            )
        )
        df = self.rows_of(table, "audit_id", refs).withColumns(
            {"batch": batch_col, "part": batch_col}
        )
        # Rebalancing coalesces a small batch into one file and splits a large one across tasks.
        folder = f"{self._folder}/{draft}/{table}"
        df.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        for name in entries(self._spark, folder):
            self._paths[table][name.removeprefix("part=")] = f"{draft}/{table}/{name}"

    def keep_only(self, table: str, refs: Mapping[int, BatchRef]) -> None:
        """Remove a table's batches from the manifest unless ``refs`` references them."""
        referenced = {str(ref.batch) for ref in refs.values()}
        self._paths[table] = {
            batch: path
            for batch, path in self._paths[table].items()
            if batch in referenced
        }

    def rows_of(self, table: str, key: str, refs: Mapping[int, BatchRef]) -> DataFrame:
        """Read each given version or file from its referenced batch, without scanning other batches."""
        ids_by_batch = defaultdict(list)
        for value, ref in refs.items():
            ids_by_batch[str(ref.batch)].append(f"{value}L")
        predicates = (
            f"(batch = {batch} AND {key} IN ({', '.join(ids)}))"
            for batch, ids in ids_by_batch.items()
        )
        return (
            self._batches(table, ids_by_batch)
            .filter(" OR ".join(predicates) or "false")
            .drop("batch")
        )

    def all_rows(self, table: str) -> DataFrame:
        """Read all batches of a table, including stale rows."""
        return self._batches(table, self._paths[table])

    def _batches(self, table: str, batches: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._schemas[table])
        batch_paths = self._paths[table]
        # A repartitioned batch has no folder for a table in which it has no rows.
        if paths := [
            f"{self._folder}/{batch_paths[batch]}"
            for batch in batches
            if batch in batch_paths
        ]:
            return self._spark.read.schema(schema).parquet(*paths)
        return create_empty_df(self._spark, schema)
