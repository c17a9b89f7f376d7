"""Window functions for ranks, totals and shares within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from linguapath.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the group limit within each input partition before the
    shuffle, so groups can be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def group_total(value: ColumnOrName, *group_cols: str) -> Column:
    """Sum ``value`` over the row's group. Use on aggregated rows: each group runs in one task."""
    return F.sum(value).over(Window.partitionBy(*group_cols))


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return ``value_col`` as a fraction of its ``group_total``."""
    return try_divide(value_col, group_total(value_col, *group_cols))


def running_total(
    value: ColumnOrName, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    """Return the cumulative sum of ``value`` within each group. Use on groups of bounded size."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window)
