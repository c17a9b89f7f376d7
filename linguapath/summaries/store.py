"""Incrementally keep the summaries of submission versions in sync with the source files.

An update summarises only the versions whose summary is missing or stale. It reads only the referral
and contact files that contain such a version or whose size or modification time is new. This
detects late-arriving rows, in-place corrections and deleted files, so a run on the summaries
matches a run on the sources. Files that are compacted, or redelivered with additional versions,
cost one scan and invalidate nothing.

Each update commits one batch atomically, so a crash leaves the store unchanged. The Spark driver
holds only a few numbers per version and per source file, never their rows.

Batches are written in arrival order, so they mix months and accumulate superseded versions.
Compaction repartitions them by month, reading only the summaries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from linguapath.columns import PERIOD_END, PERIOD_START, SUBMISSION_KEY
from linguapath.folders import exists, scratch_folder
from linguapath.functions.dates import month_start
from linguapath.operators.pruning import key_in_ids, prune_by_keys
from linguapath.operators.rows import is_in_values, union_all
from linguapath.operators.skew import bounded_task_size
from linguapath.session import run_concurrently
from linguapath.sinks.commits import CommitLog
from linguapath.sinks.monthly import resolve_target_folder
from linguapath.sinks.tables import compressed_writes, materialize_table, staging
from linguapath.sources.reader import FILE_ID, Sources
from linguapath.sources.schemas import FACT_SOURCES
from linguapath.summaries.changes import (
    find_changed_keys,
    record_checksums,
    version_checksums,
)
from linguapath.summaries.ledger import BatchRef, SummaryManifest, find_stale_ids
from linguapath.summaries.tables import SUMMARY_TABLES, MaterializeFn, summarise

# A version covers one provider and month, so this allows 10,000 providers over ten years.
MAX_VERSIONS = 1_200_000
SUMMARISED_SOURCES = (*FACT_SOURCES, "patients")
CHECKSUM_TABLES = {
    "version_checksums": version_checksums,
    "record_checksums": record_checksums,
}


class SummaryStore:
    """A snapshot of the summaries in ``folder``, as of the latest commit when it was opened.

    Set ``afresh`` to ignore all stored data and rebuild, as required after a business rule changes.
    """

    def __init__(self, spark: SparkSession, folder: str, afresh: bool = False):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)
        self._commit = self._log.latest()
        entry = self._log.entry(self._commit) if self._commit and not afresh else {}
        self._ledger = SummaryManifest(spark, folder, entry)

    def update(self, src: Sources, versions: DataFrame) -> set[int]:
        """Build any missing or stale summaries of these submissions and return their version IDs.

        Other summaries are retained while valid, so a reinstated version needs no recomputation.
        """
        fingerprints = _collect_by_version(
            versions, xxhash64(*SUBMISSION_KEY, PERIOD_START, PERIOD_END)
        )
        manifest = SummaryManifest(self._spark, self._folder, self._ledger.entry())
        batch = manifest.next_batch
        known_files = {file: ref.stamp for file, ref in manifest.files.items()}
        files_changed = manifest.is_empty or known_files != src.files(
            SUMMARISED_SOURCES
        )
        if not (files_changed or find_stale_ids(fingerprints, manifest.versions)):
            return set()

        def add_summaries(materialize: MaterializeFn) -> None:
            stale_ids = find_stale_ids(fingerprints, manifest.versions)
            if stale_ids or self._ledger.is_empty:
                is_small_update = 2 * len(stale_ids) < len(fingerprints)
                summarise(
                    _prune_sources_to_versions(manifest, src, versions, stale_ids),
                    materialize,
                    is_small_update,
                )
            manifest.versions |= {
                version: BatchRef(batch, fingerprints[version]) for version in stale_ids
            }

        steps = (
            [partial(self._follow_files, src, manifest, batch)] if files_changed else []
        )
        # With no existing summaries to invalidate, the steps are independent and can run in parallel.
        max_workers = 1 if manifest.versions else 2
        with self._log.draft() as draft:
            materialize = partial(manifest.add, batch, draft)
            run_concurrently(
                self._spark,
                lambda step: step(materialize),
                [*steps, add_summaries],
                max_workers,
            )
            self._commit = self._log.commit(self._commit, manifest.entry(), draft)
        self._ledger = manifest
        return {
            version for version, ref in manifest.versions.items() if ref.batch == batch
        }

    def fill(self, src: Sources, versions: DataFrame) -> None:
        """Summarise these submissions for this instance only, without committing.

        No incremental update builds on the result, so checksums and record numbers are not stored.
        """
        fingerprints = _collect_by_version(versions, lit(0))
        manifest = SummaryManifest(self._spark, self._folder, {})
        batch = manifest.next_batch

        def materialize(table: str, df: DataFrame) -> DataFrame:
            return manifest.add(batch, "_passing", table, df.drop("record_number"))

        with compressed_writes(self._spark):
            summarise(
                _prune_sources_to_versions(manifest, src, versions, set(fingerprints)),
                materialize,
                few=False,
            )
        manifest.versions = {
            version: BatchRef(batch, fingerprint)
            for version, fingerprint in fingerprints.items()
        }
        self._ledger = manifest

    def compact(self, current_df: DataFrame) -> set[int]:
        """Rewrite the current submissions into one batch per month and return the moved version IDs.

        A run then reads referrals and contacts only for its window's months, and no superseded rows.
        Superseded versions stay valid in other batches. Already compacted months are not rewritten.
        """
        manifest = SummaryManifest(self._spark, self._folder, self._ledger.entry())
        groups = _find_versions_to_repartition(
            manifest.versions,
            _collect_by_version(current_df, month_start(PERIOD_START)),
        )
        if not groups:
            return set()
        batches = dict(enumerate(groups, manifest.next_batch))
        with self._log.draft() as draft:
            repartition_table = partial(manifest.regroup, draft, batches=batches)
            run_concurrently(self._spark, repartition_table, SUMMARY_TABLES)
            for batch, version_ids in batches.items():
                manifest.versions |= {
                    version: manifest.versions[version]._replace(batch=batch)
                    for version in version_ids
                }
            for table in SUMMARY_TABLES:
                manifest.keep_only(table, manifest.versions)
            for table in CHECKSUM_TABLES:
                manifest.keep_only(table, manifest.files)
            self._commit = self._log.commit(self._commit, manifest.entry(), draft)
        self._ledger = manifest
        return set().union(*groups)

    def retired_folders(self) -> list[str]:
        """List folders referenced only by older commits, safe to delete once no run reads those."""
        all_paths, latest_paths = set(), set()
        for commit_id in range(1, self._log.latest() + 1):
            latest_paths = SummaryManifest(
                self._spark, self._folder, self._log.entry(commit_id)
            ).paths
            all_paths |= latest_paths
        obsolete_folders = (
            f"{self._folder}/{path}" for path in sorted(all_paths - latest_paths)
        )
        return [folder for folder in obsolete_folders if exists(self._spark, folder)]

    def read(self, table: str, versions: Iterable[int]) -> DataFrame:
        """Read a summary table for these versions, skipping batches that contain none of them."""
        refs = {version: self._ledger.versions[version] for version in versions}
        return self._ledger.rows_of(table, "audit_id", refs)

    def is_mixed(self, versions: Collection[int]) -> bool:
        """Return whether the batches containing these versions consist mostly of other versions."""
        refs = self._ledger.versions
        scanned_batches = {refs[version].batch for version in versions}
        return sum(ref.batch in scanned_batches for ref in refs.values()) > 2 * len(
            versions
        )

    def _follow_files(
        self,
        src: Sources,
        manifest: SummaryManifest,
        batch: int,
        materialize: MaterializeFn,
    ) -> None:
        """Record new and modified files in ``manifest`` and invalidate the affected versions."""
        files = src.files(SUMMARISED_SOURCES)
        unprocessed_files = find_stale_ids(files, manifest.files)
        replaced_files = {
            file: ref
            for file, ref in manifest.files.items()
            if files.get(file) != ref.stamp
        }
        is_unprocessed = (
            is_in_values(FILE_ID, unprocessed_files)
            if len(unprocessed_files) < len(files)
            else lit(True)
        )

        def write_checksums(table: str) -> DataFrame:
            return materialize(table, CHECKSUM_TABLES[table](src, is_unprocessed))

        new_checksums = run_concurrently(
            self._spark, write_checksums, list(CHECKSUM_TABLES)
        )
        manifest.files = {
            file: ref
            for file, ref in manifest.files.items()
            if file not in replaced_files
        }
        manifest.files |= {
            file: BatchRef(batch, files[file]) for file in unprocessed_files
        }
        if self._ledger.versions:
            for version in self._outdated(replaced_files, *new_checksums):
                manifest.versions.pop(version, None)

    def _outdated(
        self,
        replaced_files: Mapping[int, BatchRef],
        versions: DataFrame,
        records: DataFrame,
    ) -> set[int]:
        """Return the versions whose rows or patients differ between the replaced and new files."""
        old_versions, old_records = (
            self._ledger.rows_of(table, "file", replaced_files)
            for table in CHECKSUM_TABLES
        )
        patient_refs_df = union_all(
            self.read(table, self._ledger.versions).select("audit_id", "record_number")
            for table in ("referrals", "ballots")
        )
        with staging(self._spark) as stage:
            changed_records_df = stage(
                find_changed_keys(old_records, records, "record_number")
            )
            candidates_df = prune_by_keys(
                patient_refs_df, changed_records_df, "record_number"
            ).distinct()
            dependent_versions_df = candidates_df.join(
                changed_records_df, "record_number"
            ).select("audit_id")
            affected_df = find_changed_keys(old_versions, versions, "audit_id").union(
                dependent_versions_df
            )
            return _collect_distinct_values(
                affected_df.filter(is_in_values("audit_id", self._ledger.versions))
            )


def get_summaries_folder(spark: SparkSession, target: str) -> str:
    """Return the summary store path for a target, which is a folder or ``catalog:DATABASE``."""
    return f"{resolve_target_folder(spark, target)}/_summaries"


@contextmanager
def updated_store(
    src: Sources,
    versions: DataFrame,
    folder: str | None,
    afresh: bool = False,
    bound_block: bool = True,
) -> Iterator[SummaryStore]:
    """Yield the store in ``folder`` after updating it for these submissions.

    The summaries last only for the ``with`` block if no folder is given, or if a source is not
    file-backed (e.g. a view), since its changes cannot be detected. The update runs under the
    sources' ``bounded_task_size``. With ``bound_block``, so does the body of the block.
    """
    untracked_sources = [
        name for name in SUMMARISED_SOURCES if not src.shows_files(name)
    ]
    with scratch_folder(src.spark) as scratch:
        if untracked_sources:
            snapshots = {
                name: materialize_table(src.as_sent(name), f"{scratch}/{name}")
                for name in untracked_sources
            }
            src, folder = src.replace(**snapshots), None
        store = SummaryStore(src.spark, folder or scratch, afresh)
        with ExitStack() as stack:
            stack.enter_context(
                bounded_task_size(*map(src.as_sent, SUMMARISED_SOURCES))
            )
            (store.update if folder else store.fill)(src, versions)
            if not bound_block:
                stack.close()
            yield store


def _prune_sources_to_versions(
    manifest: SummaryManifest, src: Sources, versions: DataFrame, stale_ids: set[int]
) -> Sources:
    """Return sources in which only the versions in ``stale_ids`` are current.

    Only their files are read, except on the initial load, where pruning would skip almost nothing.
    """
    is_stale, predicate = key_in_ids("audit_id", stale_ids), lit(True)
    if manifest.versions:
        file_ids = _collect_distinct_values(
            manifest.all_rows("version_checksums").filter(is_stale).select("file")
        )
        predicate = is_stale & is_in_values(FILE_ID, file_ids)
    return src.replace(
        submissions=versions.filter(is_stale).withColumn("is_latest", lit(True)),
        **{name: src.as_sent(name).filter(predicate) for name in FACT_SOURCES},
    )


def _collect_by_version(versions: DataFrame, value: Column) -> dict[int, Any]:
    values_by_version = dict(versions.select("audit_id", value).take(MAX_VERSIONS + 1))
    if len(values_by_version) > MAX_VERSIONS:
        raise ValueError(f"a store can list {MAX_VERSIONS} submission versions at most")
    return values_by_version


def _find_versions_to_repartition(
    refs: Mapping[int, BatchRef], months: Mapping[int, date]
) -> list[set[int]]:
    """Return the groups of versions that need a new batch, given each current version's month.

    There is one group per month that does not map one-to-one to a batch, followed by a group of
    the superseded versions that would otherwise remain in the rewritten batches.
    """
    batch_sizes = Counter(ref.batch for ref in refs.values())
    versions_by_month = defaultdict(set)
    for version in sorted(refs.keys() & months.keys()):
        versions_by_month[months[version]].add(version)
    groups, rewritten_batches = [], set()
    for version_ids in versions_by_month.values():
        batches = {refs[version].batch for version in version_ids}
        if [batch_sizes[batch] for batch in batches] != [len(version_ids)]:
            groups.append(version_ids)
            rewritten_batches |= batches
    superseded_ids = {
        version
        for version in refs.keys() - months.keys()
        if refs[version].batch in rewritten_batches
    }
    return [*groups, superseded_ids] if superseded_ids else groups


def _collect_distinct_values(df: DataFrame) -> set[int]:
    return {value for (value,) in df.distinct().collect()}
