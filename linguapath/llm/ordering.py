"""Compute row numbers and running totals within arbitrarily large groups.

A window partitioned by group would send the whole group to one task. Instead, rows are
range-partitioned into equally sized slices, and a group that continues from earlier slices receives
their totals as an offset. Only the first and last group of a slice can span slices, which bounds
the broadcast size.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from linguapath.operators.ranking import group_total, running_total
from linguapath.sinks.tables import Stage


class Aggregator(NamedTuple):
    """An integer aggregate with identity 0, and a function that combines two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, operator.add)
XOR = Aggregator(bit_xor, lambda left, right: left.bitwiseXOR(right))


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[str], stage: Stage
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, its ``group_size`` and its ``slice``.

    ``group_col`` must not contain nulls. Nulls in ``order_by`` sort first, and tied rows get
    consecutive positions.
    """
    # Use the input partition id as a tie-breaker so many equal rows can still be split across slices.
    staged = stage(df.withColumn("origin", spark_partition_id()))
    range_partitioned = staged.repartitionByRange(group_col, *order_by, "origin").drop(
        "origin"
    )
    sliced = stage(range_partitioned.withColumn("slice", spark_partition_id()))
    spanning_groups = (
        sliced.groupBy(group_col, "slice")
        .count()
        .withColumn("total", group_total("count", group_col))
        .withColumn(
            "earlier", running_total("count", [group_col], ["slice"]) - col("count")
        )
        .filter(col("total") > col("count"))
    )
    slice_window = Window.partitionBy(group_col, "slice")
    position = (
        row_number().over(slice_window.orderBy(*order_by))
        - 1
        + coalesce("earlier", lit(0))
    )
    return sliced.join(broadcast(spanning_groups), [group_col, "slice"], "left").select(
        *sliced.columns,
        position.alias("position"),
        coalesce("total", count("*").over(slice_window)).alias("group_size"),
    )


def add_prefix_aggregates(
    df: DataFrame, group_col: str, **aggregators: Aggregator
) -> DataFrame:
    """Add ``NAME_before``, the aggregate of column ``NAME`` over the group's preceding rows.

    ``df`` must have the columns added by ``add_row_numbers``.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: zeroifnull(aggregators[name].aggregate(name).over(preceding))
            for name in aggregators
        }

    slice_totals = df.groupBy(group_col, "slice").agg(
        F.min("position").alias("position"),
        *(
            aggregator.aggregate(name).alias(name)
            for name, aggregator in aggregators.items()
        ),
    )
    offsets = (
        slice_totals.withColumns(
            aggregate_preceding(Window.partitionBy(group_col).orderBy("slice"))
        )
        .filter(col("position") > 0)
        .select(group_col, "slice", struct(*aggregators).alias("carried"))
    )
    local_prefixes = aggregate_preceding(
        Window.partitionBy(group_col, "slice").orderBy("position")
    )
    totals = (
        aggregator.combine(local_prefixes[name], zeroifnull(f"carried.{name}")).alias(
            f"{name}_before"
        )
        for name, aggregator in aggregators.items()
    )
    return df.join(broadcast(offsets), [group_col, "slice"], "left").select(
        *df.columns, *totals
    )
