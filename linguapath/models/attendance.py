"""Predict the risk of a missed appointment, so that reminders and bookings can be targeted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    log2,
    ltrim,
)

from linguapath import codes
from linguapath.columns import AGE, CONTACT_DATE, CONTACT_ID, PREFERRED_CODE
from linguapath.folders import resolve_output_folder
from linguapath.functions.classifiers import valid_age
from linguapath.functions.conditions import attended, missed
from linguapath.models.training import (
    fit_logistic_regression,
    load_model,
    predicted_probability,
    save_model,
    training_cutoff,
)
from linguapath.operators.populations import (
    get_current_contacts,
    get_current_referrals,
    with_patient,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_salted
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

APPOINTMENT_KEY = ("pathway_id", CONTACT_ID, CONTACT_DATE)
FEATURES = (
    "provider_id",
    "language_code",
    "prefers_english",
    "app_type",
    "age_decade",
    "earlier_appointments",
    "earlier_missed_tenths",
    "missed_last_time",
)


def missed_appointment_risk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and save a missed-appointment model, then score the most recent appointments.

    The model is trained on appointments dated before the last two months and scores the rest.
    Features cover provider, age, language, appointment type and the pathway's attendance history.
    Same-day attendance is excluded to avoid label leakage.
    """
    src = Sources(spark, source)
    target = resolve_output_folder(spark, target)
    model_folder = f"{target}/missed_appointment_model"
    is_train = col(CONTACT_DATE) < training_cutoff(src.submissions)
    with staging(spark) as stage:
        appointments = stage(get_uncancelled_appointments(src))
        features_df = stage(add_appointment_features(appointments, src))
        model = fit_logistic_regression(
            features_df.filter(is_train), FEATURES, col("missed")
        )
        save_model(spark, model, model_folder)
        scored = load_model(spark, model_folder).transform(
            features_df.filter(~is_train)
        )
        risks = scored.select(
            *APPOINTMENT_KEY, "missed", predicted_probability().alias("risk")
        )
        return materialize_table(risks, f"{target}/missed_appointment_risk")


def get_uncancelled_appointments(src: Sources) -> DataFrame:
    """Return one row per uncancelled appointment, flagged ``missed`` if any of its rows is."""
    contacts = drop_null_rows(get_current_contacts(src), *APPOINTMENT_KEY).filter(
        attended() | missed()
    )
    return (
        with_patient(contacts, src, "left")
        .groupBy(*APPOINTMENT_KEY)
        .agg(
            bool_or(missed()).alias("missed"),
            F.min("provider_id").alias("provider_id"),
            F.min(PREFERRED_CODE).alias("language_code"),
            F.min(ltrim("app_type", lit("0 "))).alias("app_type"),
        )
    )


def add_appointment_features(appointments: DataFrame, src: Sources) -> DataFrame:
    """Add the ``FEATURES`` derived from the pathway's referral and strictly earlier appointments.

    History is pre-aggregated by day, so even a skewed catch-all pathway has at most one row per
    date in its window partition.
    """
    ages = (
        get_current_referrals(src)
        .groupBy("pathway_id")
        .agg(F.max(valid_age(AGE)).alias("age"))
    )
    window = Window.partitionBy("pathway_id").orderBy(CONTACT_DATE)
    prior_days = window.rowsBetween(Window.unboundedPreceding, -1)
    num_booked = F.sum("booked").over(prior_days)
    num_missed = F.sum("not_kept").over(prior_days)
    history = (
        appointments.groupBy("pathway_id", CONTACT_DATE)
        .agg(count("*").alias("booked"), count_if("missed").alias("not_kept"))
        .join(ages, "pathway_id", "left")
        .select(
            "pathway_id",
            CONTACT_DATE,
            floor(col("age") / 10).alias("age_decade"),
            floor(log2(num_booked)).alias("earlier_appointments"),
            F.round(10 * num_missed / (num_booked + 2)).alias("earlier_missed_tenths"),
            lag(2 * col("not_kept") > col("booked"))
            .over(window)
            .alias("missed_last_time"),
        )
    )
    features_df = join_salted(appointments, history, ["pathway_id", CONTACT_DATE])
    return features_df.withColumn(
        "prefers_english", col("language_code") == codes.ENGLISH
    )
