"""Quarterly activity by provider and language, with small counts suppressed."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    to_json,
    when,
)

from linguapath import codes
from linguapath.columns import FIRST_THERAPY_ON, PREFERRED_CODE, RECEIVED_ON
from linguapath.disclosure import cycles
from linguapath.folders import table_path
from linguapath.functions.conditions import any_row
from linguapath.functions.dates import in_period, quarter_start
from linguapath.operators.joins import join_region, replace_unlisted_codes
from linguapath.operators.populations import get_pathway_rows, with_patient
from linguapath.sinks.tables import get_overwrite_writer
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cycles)

MIN_PUBLISHED_COUNT = 5
ROUNDING_BASE = 5
TOTAL = "All"

RELEASE_SCHEMA = schema_of(
    quarter=DATE,
    provider_id=STRING,
    language_code=STRING,
    referred=BIGINT,
    accessed=BIGINT,
)
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def quarterly_activity(src: Sources) -> DataFrame:
    """Return unsuppressed counts of pathways referred and first treated, by provider and language.

    Missing and unlisted codes are mapped to ``unknown``, so free text cannot leak into a release.
    """
    is_referred = in_period(RECEIVED_ON)
    is_accessed = in_period(FIRST_THERAPY_ON)
    pathways = with_patient(
        get_pathway_rows(src).where(is_referred | is_accessed), src, "left"
    )
    group_cols = ("quarter", "provider_id", "language_code")
    return (
        replace_unlisted_codes(pathways, src.languages, PREFERRED_CODE)
        .withColumns(
            {"quarter": quarter_start("month"), "language_code": col(PREFERRED_CODE)}
        )
        .groupBy(*group_cols, "pathway_id")
        .agg(
            any_row(is_referred).alias("referred"),
            any_row(is_accessed).alias("accessed"),
        )
        .groupBy(*group_cols)
        .agg(
            count_if("referred").alias("referred"),
            count_if("accessed").alias("accessed"),
        )
    )


def suppress_and_round(count: Column) -> Column:
    """Return null for small counts, including zero; round others to the nearest multiple of five."""
    rounded = F.round(count / ROUNDING_BASE).cast("bigint") * ROUNDING_BASE
    return when(count >= MIN_PUBLISHED_COUNT, rounded)


def suppressed_activity_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export activity by provider and language as CSV partitioned by quarter, and read it back.

    Counts are suppressed or rounded before the write, so the files never contain raw counts.
    """
    path = table_path(spark, target, "activity_release")
    release = quarterly_activity(Sources(spark, source)).withColumns(
        {
            col_name: suppress_and_round(col(col_name))
            for col_name in ("referred", "accessed")
        }
    )
    get_overwrite_writer(release, path).options(**CSV_OPTIONS).partitionBy(
        "quarter"
    ).csv(path)
    stored = spark.read.schema(RELEASE_SCHEMA).options(**CSV_OPTIONS).csv(path)
    # CSV reads empty strings back as null. Ids and codes are never null, so restore them.
    return stored.select(*RELEASE_SCHEMA.names).fillna("")


def secondary_suppression(spark: SparkSession, source: str) -> DataFrame:
    """Return exact quarterly referral counts by area and language, with cell suppression applied.

    Rows cover the provider, regional and national levels, for each language and for ``All``, and
    the totals are additive. Counts below five are marked ``suppressed`` (primary suppression),
    along with enough other cells to prevent deriving them from the totals (secondary suppression),
    even in combination with the rounded ``suppressed_activity_release``. The output does not
    distinguish primary from secondary suppression. Combinations with no referrals are omitted.
    """
    src = Sources(spark, source)
    counts = quarterly_activity(src).where(col("referred") > 0)
    return apply_cell_suppression(add_totals(join_region(counts, src.providers)))


def add_totals(counts: DataFrame) -> DataFrame:
    """Add regional and national totals to the provider counts, by language and for ``All``."""
    has_provider = isnotnull("provider_id")
    has_region = isnotnull("region_name")
    level = (
        when(has_provider, "Provider")
        .when(has_region, "Region")
        .otherwise(codes.NATIONAL)
    )
    base_cols = ["quarter", "language_code"]
    area_groupings = ([], ["region_name"], ["region_name", "provider_id"])
    return (
        counts.withColumn("language_code", explode(array("language_code", lit(TOTAL))))
        .groupingSets(
            [base_cols + cols for cols in area_groupings],
            *base_cols,
            *area_groupings[-1],
        )
        .agg(F.sum("referred").alias("referred"))
        .select(
            "quarter",
            level.alias("level"),
            coalesce("provider_id", "region_name", lit(TOTAL)).alias("area"),
            "region_name",
            "language_code",
            "referred",
        )
    )


def apply_cell_suppression(cells: DataFrame) -> DataFrame:
    """Apply primary and secondary cell suppression to the output of ``add_totals``.

    Each quarter is processed in a single task and has at most one cell per area and listed language.
    """

    def build_node_id(node_type: str, *key_cols: str) -> Column:
        return to_json(array(lit(node_type), *key_cols))

    # Flow runs from the national level down to providers by language, and back up through ``All``.
    hierarchy = array(
        build_node_id("everyone"),
        build_node_id("nation", "language_code"),
        build_node_id("region", "region_name", "language_code"),
        build_node_id("provider", "area"),
    )
    depth = array_position(lit([codes.NATIONAL, "Region", "Provider"]), col("level"))
    parent_node = hierarchy[depth - 1]
    child_node = hierarchy[depth]
    is_total = col("language_code") == TOTAL
    count = col("referred")

    def is_feasible(candidate: Column) -> Column:
        """Check that a candidate count is consistent with the published data.

        It must be positive, since empty cells are omitted. Provider-by-language cells must also
        match the rounded release.
        """
        in_rounded_release = (col("level") == "Provider") & ~is_total
        matches_rounded = suppress_and_round(candidate).eqNullSafe(
            suppress_and_round(count)
        )
        return (candidate > 0) & (~in_rounded_release | matches_rounded)

    arcs = cells.withColumns(
        {
            "suppressed": count < MIN_PUBLISHED_COUNT,
            "can_rise": is_feasible(count + 1),
            "can_fall": is_feasible(count - 1),
            "tail": when(is_total, child_node).otherwise(parent_node),
            "head": when(is_total, parent_node).otherwise(child_node),
        }
    )
    protected = arcs.groupBy("quarter").applyInPandas(cycles.hide_cycles, arcs.schema)
    published_count = when(~col("suppressed"), col("referred"))
    return protected.withColumn("referred", published_count).select(
        *cells.columns, "suppressed"
    )
