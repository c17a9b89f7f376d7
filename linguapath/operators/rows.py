"""Row-level helpers for deduplication, filtering and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from linguapath.functions import ColumnOrName


def distinct_rows(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal.

    Partial aggregation deduplicates before the shuffle, so heavily duplicated input is cheap.
    """
    return df.select(*columns).distinct()


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    return df.filter(reduce(lambda left, right: left & right, map(isnotnull, columns)))


def is_in_values(expr: str, values: Iterable[int]) -> Column:
    """Test if a column or SQL expression is in ``values``. Faster than ``isin`` for long lists."""
    in_list = ", ".join(f"{value}L" for value in sorted(values))
    return F.expr(f"{expr} IN ({in_list})" if in_list else "false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
