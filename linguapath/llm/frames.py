"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linguapath.operators.skew import MAX_SALTED_KEYS
from linguapath.session import session_settings
from linguapath.sinks.tables import Stage, staging
from linguapath.sources.reader import get_source_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROWS_PER_SALT_BUCKET = 1000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``directory``."""
    return spark.read.parquet(get_source_path(directory, name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Text data fills the default 64 MB batch, and each task then holds several off-heap copies of it.
    The setting is not restored, because the DataFrames that need it are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "4m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Like ``staging``, but clean up a step's shuffle files as soon as its result is materialised."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, cleanup_conf), staging(spark) as stage:
        yield stage


def row_key() -> Column:
    """Return a non-null document key that is equal only for equal ``doc_id`` and ``text``.

    Duplicate texts with different ids get different keys, so they do not skew joins on this key.
    """
    return concat_ws(":", col("doc_id"), F.hex(xxhash64("text"))).alias("row_key")


def pack_columns(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(struct("*").alias("row"), *working_columns)


def unpack_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the packed columns and add ``outputs``, replacing any columns of the same name."""
    names = rows.schema["row"].dataType.names
    restored_columns = [
        outputs.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *restored_columns, *(column.alias(name) for name, column in outputs.items())
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a materialised ``lookup`` whose ``n_facts`` column counts the facts per key.

    The facts of a hot key are split into salt buckets by the hash of ``spread``, and its lookup row
    is replicated to each bucket. Only the ``MAX_SALTED_KEYS`` hottest keys are broadcast, and no
    other key can account for more than ``1 / MAX_SALTED_KEYS`` of the facts.
    """
    on = list(on)
    max_buckets = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_buckets = least(
        ceil(col("n_facts") / ROWS_PER_SALT_BUCKET), lit(max_buckets)
    )
    hot_keys = broadcast(
        lookup.filter(col("n_facts") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("n_facts"), *on)
        .limit(MAX_SALTED_KEYS)
        .select(*on, required_buckets.alias("slices"))
    )
    n_buckets = coalesce("slices", lit(1))
    salted_facts = facts.join(hot_keys, on, "left").withColumn(
        "slice", pmod(xxhash64(spread), n_buckets)
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "slice", explode(sequence(lit(0), n_buckets - 1))
    )
    joined = salted_facts.drop("slices").join(
        replicated_lookup.drop("slices", "n_facts"), [*on, "slice"], how
    )
    return joined.drop("slice")


def get_most_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return up to ``max_keys`` rows, each with a higher ``n_facts`` than any excluded row.

    ``counts`` should be materialised. The cutoff comes from a histogram of at most 1,024
    logarithmic bins, which avoids sorting the table.
    """
    log_bin = floor(16 * log2("n_facts"))
    histogram = counts.groupBy(log_bin.alias("level")).count().collect()
    cumulative_count = 0
    for bin_index, bin_count in sorted(histogram, reverse=True):
        cumulative_count += bin_count
        if cumulative_count > max_keys:
            return counts.filter(log_bin > bin_index)
    return counts
