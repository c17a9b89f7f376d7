"""Stratified sampling of completed pathways for case review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, least, lit, sha2

from linguapath.operators.populations import get_completed_courses, with_listed_language
from linguapath.operators.ranking import top_n_per_group
from linguapath.operators.rows import distinct_rows
from linguapath.sources.reader import Sources


def stratified_audit_sample(
    spark: SparkSession, source: str, per_language: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Sample up to ``per_language`` completed pathways per language, regardless of its frequency.

    Pathways are ordered by a salted hash of their ID, so the sample is reproducible.
    ``weight`` scales each language's sample up to its full population of pathways.
    """
    src = Sources(spark, source)
    population_df = distinct_rows(
        with_listed_language(get_completed_courses(src), src),
        "language_code",
        "pathway_id",
    )
    stratum_sizes = population_df.groupBy("language_code").agg(
        count("*").alias("stratum_size")
    )
    salted_hash = sha2(concat(lit(salt), "pathway_id"), 256)
    return (
        top_n_per_group(
            population_df, ["language_code"], [salted_hash], per_language, "draw"
        )
        .join(stratum_sizes, "language_code")
        .withColumn(
            "weight", col("stratum_size") / least("stratum_size", lit(per_language))
        )
    )
