"""Run a streaming job on an input directory, or backfill it by replaying stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from linguapath.folders import read_parquet_columns, scratch_folder, table_path
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.skew import bounded_task_size
from linguapath.session import session_settings
from linguapath.sinks.tables import compressed_writes, read_table, unsorted_writes
from linguapath.sources.reader import (
    Sources,
    conform_to_schema,
    validate_schema,
    scan_source,
)
from linguapath.sources.schemas import SOURCE_SCHEMAS
from linguapath.streaming.admission import VersionReadinessBuffer

BUFFERED_TABLES = {"referrals", "care_contacts"}

# State grows with the number of pathways, so keep it off-heap and checkpoint only its changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Cap the micro-batch size when processing a backlog, and never skip a file because of its age.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 256 * 1024**3, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """Base class for jobs that stream some source tables and read the others from ``source``.

    Output tables and the checkpoint are stored in ``target/NAME``. A job restarted on the same
    target resumes from its checkpoint.
    """

    name: str
    streamed_tables: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.source = source
        self.folder = table_path(spark, target, self.name)
        self.src = Sources(spark, source)

    @abstractmethod
    def transform(self, sources: Sources) -> DataFrame:
        """Build the streaming plan from ``sources``, in which ``streamed_tables`` are streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches processed so far from the job's tables."""

    def ready_versions(self) -> DataFrame:
        """Return the submissions whose rows can be processed now."""
        return filter_latest_submissions(self.src.submissions)

    def catch_up(self, input_dir: str) -> None:
        """Process the Parquet files that have arrived in ``input_dir/TABLE`` since the last run.

        The static tables' file listings are refreshed on each run. Referrals and contacts whose
        submission is not yet in ``ready_versions`` are buffered until the first run after it is.
        """
        self.src = Sources(self.spark, self.source)
        folders = {table: f"{input_dir}/{table}" for table in self.streamed_tables}
        for table in folders.keys() & BUFFERED_TABLES:
            buffer = VersionReadinessBuffer(
                self.spark, self.folder, table, self.ready_versions()
            )
            buffer.release()
            stream_df = self._arriving(table, folders[table])
            self._drain(
                stream_df.writeStream.foreachBatch(buffer.sort),
                f"gate_checkpoints/{table}",
            )
            folders[table] = f"{self.folder}/admitted/{table}"
        self._process(folders)

    def replay(self, num_chunks: int = 3) -> DataFrame:
        """Replay the stored history of the streamed tables through the job, and return its result.

        This backfills the job's tables before it goes live. Rows are hashed by file name and row
        index into ``num_chunks`` chunks, which spreads both dates and duplicates across chunks.
        The job is stopped and restarted between chunks.
        """
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        tables = {
            name: scan_source(self.spark, self.source, name)
            for name in self.streamed_tables
        }
        with scratch_folder(self.spark) as input_dir, compressed_writes(self.spark):
            for chunk_index in range(num_chunks):
                for name, df in tables.items():
                    chunk_df = conform_to_schema(
                        df.filter(pmod(position_hash, num_chunks) == chunk_index), name
                    )
                    chunk_df.write.mode("append").parquet(f"{input_dir}/{name}")
                self._process({name: f"{input_dir}/{name}" for name in tables})
        return self.result()

    def _process(self, folders: dict[str, str]) -> None:
        streams = {
            table: self._arriving(table, folder) for table, folder in folders.items()
        }
        writer = self.transform(self.src.replace(**streams)).writeStream
        # Each batch is compared with all earlier data, so size tasks by the total input so far.
        input_dfs = (
            read_table(self.spark, folders[name], streams[name].schema)
            for name in streams
        )
        with bounded_task_size(*input_dfs):
            self._drain(
                writer.outputMode(self.output_mode).foreachBatch(self.store),
                "checkpoint",
            )

    def _arriving(self, table: str, folder: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[table]
        if file_columns := read_parquet_columns(self.spark, folder):
            schema = validate_schema(table, folder, file_columns, strict=False)
        return (
            self.spark.readStream.schema(schema)
            .options(**FILE_SOURCE_OPTIONS)
            .parquet(folder)
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.folder}/{checkpoint_dir}")
        with unsorted_writes(self.spark), compressed_writes(self.spark):
            with session_settings(self.spark, STATE_STORE_SETTINGS):
                query = writer.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
