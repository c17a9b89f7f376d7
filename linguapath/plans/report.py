"""Shared logic for computing the five reports and publishing them by month."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import NumericType, StructType

from linguapath import codes
from linguapath.folders import resolve_output_folder
from linguapath.operators.periods import get_reporting_window
from linguapath.plans.inputs import ReportInputs
from linguapath.sinks.monthly import PublishedTable, get_monthly_table
from linguapath.sources.reader import Sources
from linguapath.summaries.inputs import cheapest_inputs
from linguapath.summaries.store import get_summaries_folder


def project_report(df: DataFrame, schema: StructType, *group_cols: str) -> DataFrame:
    """Select ``group_cols``, then the columns of ``schema`` cast to their declared types.

    All reports are at national level.
    """
    national_df = df.withColumn("level", lit(codes.NATIONAL))
    return national_df.select(
        *group_cols, *(col(field.name).cast(field.dataType) for field in schema)
    )


@dataclass(frozen=True)
class Report:
    """Definition of a published table: its name, schema, label columns and query plan."""

    name: str
    schema: StructType
    labels: tuple[str, ...]
    plan: Callable[[ReportInputs], DataFrame]

    def compute(self, inputs: ReportInputs) -> DataFrame:
        """Compute the report for the reporting window of ``inputs``."""
        return project_report(self.plan(inputs), self.schema, *inputs.by)

    def table(self, spark: SparkSession, target: str) -> PublishedTable:
        """Return the report's table in ``target``, which is a folder or ``catalog:DATABASE``."""
        return get_monthly_table(spark, target, self.name, self.schema)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read all stored months of the report's table in ``target``."""
        return self.table(spark, target).read()

    def publish(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        offset: int,
        lookback: int | None,
    ) -> DataFrame:
        """Refresh only this report, then read back and return the published table."""
        src = Sources(spark, source)
        target = resolve_output_folder(spark, target)
        table = self.table(spark, target)
        window = table.widen(get_reporting_window(src.submissions, offset, lookback))
        summaries_folder = get_summaries_folder(spark, target)
        with cheapest_inputs(src, window, summaries_folder) as inputs, table.replacing(
            window
        ) as prepare:
            publish = prepare(self.compute(inputs))
            publish()
        return table.read()

    def as_measures(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Unpivot numeric columns into the long format all reports share, led by ``id_cols``."""
        labels = [coalesce(label, lit("")) for label in self.labels]
        numeric_cols = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, NumericType)
        ]
        return df.select(
            *id_cols,
            lit(self.name).alias("report"),
            "month",
            concat_ws("|", *labels).alias("label"),
            *(col(col_name).cast("double") for col_name in numeric_cols),
        ).unpivot(
            [*id_cols, "report", "month", "label"], numeric_cols, "measure", "value"
        )
