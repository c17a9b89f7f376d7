"""Published tables partitioned by month, stored in a folder or in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linguapath.folders import create_marker, entries
from linguapath.operators.periods import ReportingWindow
from linguapath.session import session_settings
from linguapath.sinks.snapshots import SnapshotTable
from linguapath.sinks.tables import create_empty_df, staging
from linguapath.sources.reader import CATALOG_PREFIX, is_catalog_location

# Stages a window's rows and returns a callback that publishes them.
PrepareWrite = Callable[[DataFrame], Callable[[], object]]


class MonthlyTable:
    """A snapshot table in ``folder``, partitioned by month.

    A window's months are replaced atomically: readers never see a mix of old and new, even during
    a write or after a crash. Each snapshot records the windows written so far.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.snapshots = SnapshotTable(spark, folder, schema, "month")

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has not been written yet."""
        return self.snapshots.read()

    def widen(self, window: ReportingWindow) -> ReportingWindow:
        """Expand ``window`` to cover all stored data in its first and last months."""
        latest = self.snapshots.snapshot()
        return _expand_window(
            window, [*_read_window_markers(self), *latest.labels], latest.partitions
        )

    @contextmanager
    def replacing(self, window: ReportingWindow) -> Iterator[PrepareWrite]:
        """Yield a function that stages rows; publishing them overwrites the window's months."""
        with self.snapshots.log.draft() as staging_dir:

            def prepare(df: DataFrame) -> Callable[[], int]:
                self.snapshots.write(staging_dir, df)
                labels = [str(window)] if window.months else []
                return partial(
                    self.snapshots.commit, staging_dir, window.months, *labels
                )

            yield prepare

    def freeze(self) -> int:
        """Return the snapshot version of the table's current contents."""
        return self.snapshots.log.latest()

    def restore(self, version: int) -> None:
        """Roll the table back to the given snapshot version."""
        self.snapshots.restore(version)


class CatalogMonthlyTable:
    """A regular catalog table partitioned by month. Creates the table and database if missing.

    Months are replaced with ``INSERT OVERWRITE``. Its ``snapshots`` are full copies stored
    alongside the table, since any SQL client may modify it between snapshots.
    """

    def __init__(
        self, spark: SparkSession, database: str, name: str, schema: StructType
    ):
        self.spark = spark
        self.name = f"{database}.{name}"
        self._database, self._own_name = database, name
        self.schema = schema
        if not spark.catalog.tableExists(self.name):
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
            create_empty_df(spark, schema).write.saveAsTable(
                self.name, "parquet", partitionBy="month"
            )
        details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.name])
        self.folder = details_df.filter("col_name = 'Location'").first().data_type

    @cached_property
    def snapshots(self) -> SnapshotTable:
        """The snapshot table holding the copies created by ``freeze``."""
        database_dir = resolve_target_folder(
            self.spark, CATALOG_PREFIX + self._database
        )
        return SnapshotTable(
            self.spark, f"{database_dir}/_frozen/{self._own_name}", self.schema, "month"
        )

    def freeze(self) -> int:
        """Copy the table's current contents to a new snapshot and return its version."""
        return self.snapshots.overwrite(self.read().to(self.schema))

    def restore(self, version: int) -> None:
        """Roll the table back to the given snapshot version."""
        snapshot_df = self.snapshots.read(version)
        self._overwrite(
            snapshot_df, _collect_months(self.read()) - _collect_months(snapshot_df)
        )

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.spark.table(self.name).select(*self.schema.names)

    def widen(self, window: ReportingWindow) -> ReportingWindow:
        """Expand ``window`` to cover all stored data in its first and last months."""
        return _expand_window(
            window,
            _read_window_markers(self),
            _collect_months(_filter_to_window_months(self.read(), window)),
        )

    @contextmanager
    def replacing(self, window: ReportingWindow) -> Iterator[PrepareWrite]:
        """Yield a function that stages rows; publishing them overwrites the window's months."""
        with staging(self.spark) as stage:
            yield lambda df: partial(
                self._publish, stage(_filter_to_window_months(df, window)), window
            )

    def _publish(self, df: DataFrame, window: ReportingWindow) -> None:
        self._overwrite(
            df,
            _collect_months(_filter_to_window_months(self.read(), window))
            - _collect_months(df),
        )
        if window.months:
            create_marker(self.spark, f"{self.folder}/_windows/{window}")

    def _overwrite(self, df: DataFrame, months_to_clear: Iterable[str]) -> None:
        """Overwrite the months in ``df`` in one write, then empty each of ``months_to_clear``."""
        aligned_df = df.select(*self.spark.table(self.name).columns)
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            aligned_df.write.insertInto(self.name, overwrite=True)
        clear_sql = "INSERT OVERWRITE IDENTIFIER(:name) PARTITION (month = {month}) TABLE {rows}"
        for month in months_to_clear:
            empty_df = aligned_df.drop("month").limit(0)
            self.spark.sql(clear_sql, {"name": self.name}, month=month, rows=empty_df)


PublishedTable = MonthlyTable | CatalogMonthlyTable


def get_monthly_table(
    spark: SparkSession, target: str, name: str, schema: StructType
) -> PublishedTable:
    """Return the table ``name`` in ``target``, which is a folder or ``catalog:DATABASE``."""
    if is_catalog_location(target):
        return CatalogMonthlyTable(
            spark, target.removeprefix(CATALOG_PREFIX), name, schema
        )
    return MonthlyTable(spark, f"{target}/{name}", schema)


def resolve_target_folder(spark: SparkSession, target: str) -> str:
    """Return the target's folder. A catalog database must exist and resolves to its location."""
    if is_catalog_location(target):
        return spark.catalog.getDatabase(
            target.removeprefix(CATALOG_PREFIX)
        ).locationUri
    return target


def _expand_window(
    window: ReportingWindow,
    window_labels: Iterable[str],
    stored_months: Collection[str],
) -> ReportingWindow:
    """Expand ``window`` to cover the data already stored in its months.

    Windows have day granularity, but writes replace whole months. A stored month that overlaps no
    recorded window is treated as a full month of data.
    """
    stored_windows = list(map(ReportingWindow.parse, window_labels))
    tracked_months = {
        month for stored_window in stored_windows for month in stored_window.months
    }
    untracked_months = (
        m for m in window.months if m not in tracked_months and str(m) in stored_months
    )
    return window.widened(
        [*stored_windows, *map(ReportingWindow.whole_month, untracked_months)]
    )


def _read_window_markers(table: PublishedTable) -> Iterator[str]:
    """List the windows written to non-snapshot partitions, recorded as empty marker files."""
    return entries(table.spark, f"{table.folder}/_windows")


def _filter_to_window_months(df: DataFrame, window: ReportingWindow) -> DataFrame:
    return df.filter(col("month").isin(*window.months))


def _collect_months(df: DataFrame) -> set[str]:
    return {str(month) for (month,) in df.select("month").distinct().collect() if month}
