"""Impute the preferred language of pathways that have no valid one on record.

Each pathway has three candidates: the most common language overall, the most frequent other
language in its own appointments, and the most common other language at its provider. The model
estimates each candidate's hit rate conditional on the appointment evidence. Hit rates are pooled
across languages, so estimates from common languages generalise to those with few speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    mode,
    sha2,
    struct,
    when,
)

from linguapath import codes
from linguapath.columns import PREFERRED_CODE, TREATMENT_CODE
from linguapath.folders import table_path
from linguapath.functions.conditions import needed_interpreter
from linguapath.operators.joins import replace_unlisted_codes
from linguapath.operators.populations import (
    get_current_contacts,
    get_pathway_rows,
    with_patient,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_dimension
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

# Prior probability that each candidate is correct.
PRIOR_PROBABILITIES = {"usual_code": 0.5, "spoken_code": 0.25, "local_code": 0.125}
EVIDENCE_COLUMNS = ("spoken_level", "interpreter_level")


def held_out() -> Column:
    """Return a predicate for the deterministic 1/8 holdout set used to measure accuracy."""
    return sha2("pathway_id", 256) < "2"


def impute_preferred_language(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict a listed language for each pathway that has none, and for the holdout set.

    Predictions never use the pathway's own preferred codes. ``confidence`` is the chosen
    candidate's hit rate among training pathways with the same evidence.
    """
    src = Sources(spark, source)
    is_train = isnotnull("recorded_code") & ~held_out()
    with staging(spark) as stage:
        pathways = stage(_get_recorded_languages(src))
        global_mode = _get_most_common_code(pathways.filter(is_train), src.languages)
        provider_modes = stage(
            _get_provider_mode_codes(pathways.filter(is_train), global_mode)
        )
        features_df = stage(
            join_dimension(pathways, provider_modes, ["provider_id"], "left")
            .join(
                _aggregate_appointment_evidence(src, global_mode), "pathway_id", "left"
            )
            .fillna("no contacts", list(EVIDENCE_COLUMNS))
            .withColumn("usual_code", lit(global_mode).cast("string"))
        )
        hit_rates = stage(_compute_hit_rates(features_df.filter(is_train)))
        scored = join_dimension(
            features_df.filter(~is_train), hit_rates, EVIDENCE_COLUMNS, "left"
        )
        predictions = scored.withColumn("best", _best_candidate()).select(
            "pathway_id", "recorded_code", "best.predicted_code", "best.confidence"
        )
        return materialize_table(
            predictions, table_path(spark, target, "imputed_languages")
        )


def _get_recorded_languages(src: Sources) -> DataFrame:
    coded_record_number = when(isnotnull(PREFERRED_CODE), col("record_number"))
    pathway_rows = with_patient(get_pathway_rows(src), src, "left")
    return (
        replace_unlisted_codes(pathway_rows, src.languages, PREFERRED_CODE, by=None)
        .groupBy("pathway_id")
        .agg(
            max_by(PREFERRED_CODE, coded_record_number).alias("recorded_code"),
            F.min("provider_id").alias("provider_id"),
        )
    )


def _get_most_common_code(train_df: DataFrame, languages: DataFrame) -> str | None:
    """Return the most common code in the training set.

    If the set is empty, fall back to English when it is listed, or else the lowest listed code.
    """
    code = col("language_code")
    default = coalesce(F.max(when(code == codes.ENGLISH, code)), F.min(code))
    mode_code = train_df.agg(mode("recorded_code", deterministic=True)).first()[0]
    return languages.agg(default).first()[0] if mode_code is None else mode_code


def _get_provider_mode_codes(train_df: DataFrame, global_mode: str | None) -> DataFrame:
    return (
        train_df.filter(col("recorded_code") != global_mode)
        .groupBy("provider_id")
        .agg(mode("recorded_code", deterministic=True).alias("local_code"))
    )


def _aggregate_appointment_evidence(src: Sources, global_mode: str | None) -> DataFrame:
    """Return each pathway's most frequent treatment language other than ``global_mode``.

    Also buckets how often that language was used and how often an interpreter was needed.
    """

    def bucket_frequency(count: Column) -> Column:
        share_label = when(2 * count >= F.sum("contacts"), "most").otherwise("few")
        return concat_ws(" ", least(coalesce(count, lit(0)), lit(2)), share_label)

    contacts = drop_null_rows(get_current_contacts(src), "pathway_id")
    code = col(TREATMENT_CODE)
    top_language = F.max(
        when(code != global_mode, struct("contacts", code.alias("code")))
    )
    return (
        replace_unlisted_codes(contacts, src.languages, TREATMENT_CODE, by=None)
        .groupBy("pathway_id", TREATMENT_CODE)
        .agg(
            F.count("*").alias("contacts"),
            count_if(needed_interpreter()).alias("interpreted"),
        )
        .groupBy("pathway_id")
        .agg(
            top_language["code"].alias("spoken_code"),
            bucket_frequency(top_language["contacts"]).alias("spoken_level"),
            bucket_frequency(F.sum("interpreted")).alias("interpreter_level"),
        )
    )


def _compute_hit_rates(train_df: DataFrame) -> DataFrame:
    def hit_rate(candidate: str) -> Column:
        hits = count_if(col(candidate) == col("recorded_code"))
        return (hits + PRIOR_PROBABILITIES[candidate]) / (F.count(candidate) + 1)

    rates = [
        hit_rate(candidate).alias(f"{candidate}_chance")
        for candidate in PRIOR_PROBABILITIES
    ]
    return train_df.groupBy(*EVIDENCE_COLUMNS).agg(*rates)


def _best_candidate() -> Column:
    predictions = []
    for candidate, prior in PRIOR_PROBABILITIES.items():
        probability = coalesce(f"{candidate}_chance", lit(prior))
        prediction = struct(
            probability.alias("confidence"), col(candidate).alias("predicted_code")
        )
        predictions.append(when(isnotnull(candidate), prediction))
    return greatest(*predictions)
