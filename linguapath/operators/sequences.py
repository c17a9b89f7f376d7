"""Transformations on time-ordered rows: event numbering, run detection and gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from linguapath.functions.dates import months_from_to, shift_months
from linguapath.operators.ranking import running_total
from linguapath.sinks.tables import Stage


def number_events(
    events: DataFrame, key: str, date_col: str, tiebreaker: str, stage: Stage
) -> DataFrame:
    """Add each event's ``position`` within its key, ``previous_day`` and the key's ``first_day``.

    A window partitioned by key, or even by key and date, would send a hot key's rows to one task.
    Instead, events are range-partitioned evenly and numbered within each partition. A key that
    spans partitions then carries over its count and dates from the earlier ones. The partitioned
    data is staged so that both steps see the same partition boundaries.
    """
    partitioned = stage(
        events.repartitionByRange(key, date_col, tiebreaker).withColumn(
            "slice", spark_partition_id()
        )
    )
    across_partitions = Window.partitionBy(key).orderBy("slice")
    carryover = (
        partitioned.groupBy(key, "slice")
        .agg(
            count("*").alias("events"),
            F.min(date_col).alias("low"),
            F.max(date_col).alias("high"),
        )
        .select(
            key,
            "slice",
            (running_total("events", [key], ["slice"]) - col("events")).alias(
                "carried_events"
            ),
            first("low").over(across_partitions).alias("carried_first_day"),
            lag("high").over(across_partitions).alias("carried_last_day"),
        )
        .filter(col("carried_events") > 0)
    )
    within_partition = Window.partitionBy(key, "slice").orderBy(date_col, tiebreaker)
    position = row_number().over(within_partition) + coalesce("carried_events", lit(0))
    # Safe to broadcast: only a partition's first key can carry over, so each has at most one row.
    return partitioned.join(broadcast(carryover), [key, "slice"], "left").select(
        *events.columns,
        position.alias("position"),
        coalesce(lag(date_col).over(within_partition), "carried_last_day").alias(
            "previous_day"
        ),
        coalesce("carried_first_day", first(date_col).over(within_partition)).alias(
            "first_day"
        ),
    )


def number_runs(df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Add ``run``, which increments whenever ``value_col`` changes, and the key's ``next_time``.

    Expects one row per key and day or month, so the date range bounds each window partition.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    flagged = df.withColumns(
        {
            "run": (~col(value_col).eqNullSafe(lag(value_col).over(window))).cast(
                "int"
            ),
            "next_time": lead(time_col).over(window),
        }
    )
    return flagged.withColumn("run", running_total("run", [key], [time_col]))


def fill_missing_months(
    counts: DataFrame, key: str, value_col: str, start: Column, end: Column
) -> DataFrame:
    """Return a row per key for every month from ``start`` to ``end``, filling gaps with 0.

    Each row is exploded to fill the gap that follows it, so ``counts`` is computed only once.
    """
    window = Window.partitionBy(key).orderBy("month")
    fill_start = when(row_number().over(window) == 1, start).otherwise(col("month"))
    fill_end = coalesce(shift_months(lead("month").over(window), -1), end)
    filled_value = when(col("filled") == col("month"), col(value_col)).otherwise(0)
    return (
        counts.withColumns({"since": fill_start, "until": fill_end})
        .withColumn("filled", explode(months_from_to("since", "until")))
        .select(key, col("filled").alias("month"), filled_value.alias(value_col))
    )
