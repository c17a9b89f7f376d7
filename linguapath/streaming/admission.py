"""Buffer rows that arrive before their submission does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit

from linguapath.operators.rows import distinct_rows
from linguapath.operators.skew import join_dimension
from linguapath.sinks.tables import read_table, staging
from linguapath.sources.reader import conform_to_schema
from linguapath.sources.schemas import BIGINT, SOURCE_SCHEMAS, schema_of
from linguapath.streaming.batch_tables import BATCH_ID, BatchPartitionedTable

RELEASES_SCHEMA = schema_of(audit_id=BIGINT, batch_id=BIGINT)


class VersionReadinessBuffer:
    """Buffers a table's rows until their version is in ``ready_versions``.

    Ready rows are appended to ``folder/admitted/TABLE``. Delivery is at-least-once: after a crash a
    row can be written twice, but is never lost. Duplicates do not affect any job's result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, ready_versions: DataFrame
    ):
        self._spark = spark
        self._table = table
        self._ready = ready_versions.select("audit_id")
        self._admitted = f"{folder}/admitted/{table}"
        self._releases = f"{folder}/releases/{table}"
        self.parked = BatchPartitionedTable(
            spark, f"{folder}/parked/{table}", SOURCE_SCHEMAS[table]
        )

    def sort(self, batch_df: DataFrame, batch_id: int) -> None:
        """Admit or buffer each row of a micro-batch. Rows with a null ``audit_id`` are admitted."""
        conformed_df = conform_to_schema(batch_df, self._table)
        ready_df = self._ready.withColumn("ready", lit(True))
        flagged_df = join_dimension(conformed_df, ready_df, ["audit_id"], "left")
        is_pending = isnull("ready") & isnotnull("audit_id")
        self._admit(flagged_df.filter(~is_pending))
        self.parked.write(flagged_df.filter(is_pending), batch_id)

    def release(self) -> None:
        """Admit the buffered rows whose version has become ready."""
        buffered_df = self.parked.read()
        released_keys = read_table(self._spark, self._releases, RELEASES_SCHEMA)
        pending_keys = distinct_rows(buffered_df, *RELEASES_SCHEMA.names).join(
            released_keys, RELEASES_SCHEMA.names, "left_anti"
        )
        with staging(self._spark) as stage:
            ready_keys = stage(
                join_dimension(pending_keys, self._ready, ["audit_id"], "left_semi")
            )
            batch_ids = ready_keys.agg(collect_set(BATCH_ID)).first()[0]
            candidates_df = buffered_df.filter(col(BATCH_ID).isin(batch_ids))
            self._admit(
                join_dimension(
                    candidates_df, ready_keys, RELEASES_SCHEMA.names, "left_semi"
                )
            )
            ready_keys.write.mode("append").parquet(self._releases)

    def _admit(self, df: DataFrame) -> None:
        df.select(*self.parked.schema.names).write.mode("append").parquet(
            self._admitted
        )
