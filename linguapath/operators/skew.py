"""Skew-resistant joins for data where one key holds a large share of the rows.

A join side is broadcast only after a size check. Above the threshold, both sides are shuffled and
hot keys are salted. Adaptive query execution alone is not enough: with thousands of shuffle
partitions Spark tracks only average block sizes, so a hot key can go undetected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from linguapath.operators.rows import is_in_values, drop_null_rows, union_all
from linguapath.session import session_settings

ROWS_PER_SLICE_SETTING = "spark.linguapath.skew.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
SAMPLED_ROWS_PER_SLICE = 100
MAX_SALTED_KEYS = 10_000
MAX_DIMENSION_BYTES = 16 * 1024 * 1024
# During a sort or aggregation, rows take tens of times more space in memory than in Parquet.
STORED_BYTES_PER_TASK = 8 * 1024 * 1024

_SALT_COLUMN = "_slice"
_SALT_COUNT_COLUMN = "_slices"
_KEY_SAMPLE_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the inputs to ``rows``, without running a job.

    This is an upper bound on the size of a result that only applies filters, groupings and lookups.
    """
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the inputs to ``rows`` are within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(*tables: DataFrame, copies: int = 1) -> int:
    """Return the number of bounded-size tasks needed to process ``copies`` of these tables.

    The count is rounded up to a multiple of the default parallelism. Spark itself sizes tasks by
    the bytes they fetch, ignoring any later fan-out. Tables of unknown size fall back to the
    session's number of shuffle partitions.
    """
    spark = tables[0].sparkSession
    total_bytes = sum(map(input_bytes, tables))
    if total_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(copies * total_bytes / (cores * STORED_BYTES_PER_TASK))
    )


def bounded_task_size(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so task count scales with these tables.

    By default, Spark shuffles into a fixed number of partitions and gives each task up to 128 MB
    of compressed rows, which spill when sorted or grouped. Small shuffles are still coalesced
    into a few tasks, and any smaller size limits already set on the session are preserved.
    """
    spark = tables[0].sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    num_partitions = max(sql_conf.numShufflePartitions(), task_count(*tables))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK,
        # With the default open cost, a task of this size would read only two files, however small.
        "spark.sql.files.openCostInBytes": STORED_BYTES_PER_TASK // 8,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, limit in limits.items():
        settings[key] = str(
            min(limit, parse_bytes(spark.conf.get(key, None) or str(limit)))
        )
    return session_settings(spark, settings)


def apply_copartitioned(
    transform: Callable[..., DataFrame],
    on: Sequence[str],
    tables: Sequence[DataFrame],
    probes: Sequence[DataFrame],
    lookups: Sequence[DataFrame] = (),
    copies: int = 1,
) -> DataFrame:
    """Apply ``transform(*tables, *lookups)`` to inputs co-partitioned by ``on``.

    The transform must never combine rows with different keys. Inputs are repartitioned once into
    partitions of bounded size, so its joins, aggregations and windows need no further shuffle.
    Keys that are hot in any of the stored ``probes`` are processed separately without
    repartitioning, so their rows are reduced before each shuffle; for those keys the ``lookups``,
    which have few rows per key, are broadcast. Skew from null keys is not handled. Partitions are
    sized for the transform to produce ``copies`` rows per input row.
    """
    if all(map(is_small, probes)):
        return transform(*tables, *lookups)
    on, num_partitions = list(on), task_count(*probes, copies=copies)
    key_samples = [
        keys
        for probe in probes
        if (keys := _get_sampled_keys(probe, on).drop_null()).num_rows
    ]
    if not key_samples:
        return transform(
            *(rows.repartition(num_partitions, *on) for rows in (*tables, *lookups))
        )
    hot_keys_df = broadcast(
        union_all(map(probes[0].sparkSession.createDataFrame, key_samples))
    )
    non_skewed = transform(
        *(
            rows.join(hot_keys_df, on, "left_anti").repartition(num_partitions, *on)
            for rows in (*tables, *lookups)
        )
    )
    skewed = transform(
        *(rows.join(hot_keys_df, on, "left_semi") for rows in tables),
        *(broadcast(rows.join(hot_keys_df, on, "left_semi")) for rows in lookups),
    )
    return non_skewed.unionByName(skewed)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a control table or code list, or use ``join_salted`` if it is too large."""
    if input_bytes(dimension) <= MAX_DIMENSION_BYTES:
        return facts.join(broadcast(dimension), list(on), how)
    return join_salted(facts, dimension, on, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` with few rows per key, salting hot keys.

    Equivalent to ``facts.join(lookup, on, how)`` for an inner, left, semi or anti join.
    A hot key's facts are spread across salt values and its lookup rows are replicated for each one.
    A row's salt depends only on its input partition, so it is deterministic across task retries.

    Hot keys are detected eagerly by sampling ``probe``, which defaults to ``facts``. Pass the
    source table if ``facts`` is expensive to compute; the sample is cached per DataFrame and
    join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    on = list(on)
    if is_small(lookup):
        return facts.join(broadcast(lookup), on, how)
    if facts.isStreaming:
        return facts.join(lookup, on, how)

    probe = facts if probe is None else probe
    keeps_null_keys = how in ("left", "left_anti")
    if not keeps_null_keys:
        facts = drop_null_rows(facts, *on)
    # Materialize the small set of hot keys here, because both join sides must see the same set.
    sampled_keys = (
        _get_sampled_keys(probe, on)
        if keeps_null_keys
        else _get_sampled_keys(probe, on).drop_null()
    )
    if sampled_keys.num_rows == 0:
        return facts.join(lookup, on, how)
    hot_keys_df = broadcast(facts.sparkSession.createDataFrame(sampled_keys))
    num_salts = coalesce(_SALT_COUNT_COLUMN, lit(1))
    partition_id = spark_partition_id()
    # Null keys never match, so they can take any salt instead of all being shuffled to one task.
    has_null_key = greatest(lit(False), *map(isnull, on))
    salted_facts = facts.join(hot_keys_df, on, "left").withColumn(
        _SALT_COLUMN,
        when(has_null_key, partition_id).otherwise(partition_id % num_salts),
    )
    salted_lookup = lookup.join(hot_keys_df, on, "left").withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop(_SALT_COUNT_COLUMN)
        .join(salted_lookup.drop(_SALT_COUNT_COLUMN), [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def join_unique_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_salted``, on an integer ``key`` that is unique in ``lookup``.

    Salting would force a shuffle of a lookup that is bucketed by the key. To avoid that, only its
    hot-key rows, at most ``MAX_SALTED_KEYS``, are broadcast, and the rest use a bucketed join.
    """
    if is_small(lookup) or facts.isStreaming or not is_bucketed(lookup, key):
        return join_salted(facts, lookup, [key], how, probe)
    hot_key_values = set(
        _get_sampled_keys(facts if probe is None else probe, [key])[key].to_pylist()
    )
    if not hot_key_values:
        return facts.join(lookup, key, how)
    is_hot = isnull(key) | is_in_values(key, hot_key_values - {None})
    skewed = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, how)
    return facts.filter(~is_hot).join(lookup, key, how).unionByName(skewed)


def is_bucketed(rows: DataFrame, key: str) -> bool:
    """Return whether ``rows`` is already hash-partitioned by ``key``, as a bucketed table is."""
    partitioning = (
        rows._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    return (
        re.fullmatch(rf"hashpartitioning\({key}#\w+, \d+\)", partitioning) is not None
    )


def _get_sampled_keys(rows: DataFrame, on: Sequence[str]) -> pa.Table:
    cache_entry = _KEY_SAMPLE_CACHE.setdefault(rows, {}).setdefault(
        tuple(on), {"lock": Lock()}
    )
    with cache_entry["lock"]:
        if "keys" not in cache_entry:
            cache_entry["keys"] = hot_keys(rows, on).toArrow()
    return cache_entry["keys"]


def hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` of the hottest keys, with the number of salts each needs.

    Counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    conf = rows.sparkSession.conf
    rows_per_salt = int(conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))
    # Allow a few salts per shuffle partition to even out hash collisions.
    max_salts = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_salt)
    num_salts = ceil(col("count") / (fraction * rows_per_salt))
    return (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .count()
        .filter(num_salts > 1)
        .orderBy(desc("count"), *on)
        .limit(MAX_SALTED_KEYS)
        .select(
            *on, least(num_salts, lit(max_salts)).cast("int").alias(_SALT_COUNT_COLUMN)
        )
    )
