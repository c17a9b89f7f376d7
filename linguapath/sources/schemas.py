"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "submissions": schema_of(
        audit_id=BIGINT,
        unique_submission_id=BIGINT,
        reporting_period_start_date=DATE,
        reporting_period_end_date=DATE,
        is_latest=INT,
        provider_id=STRING,
        submitted_at=TIMESTAMP,
    ),
    "providers": schema_of(
        provider_id=STRING,
        provider_name=STRING,
        region_name=STRING,
        merged_into=STRING,
    ),
    "language_codes": schema_of(
        language_code=STRING,
        language_name=STRING,
    ),
    "patients": schema_of(
        record_number=BIGINT,
        language_code_preferred=STRING,
        person_id=BIGINT,
    ),
    "referrals": schema_of(
        pathway_id=STRING,
        record_number=BIGINT,
        unique_submission_id=BIGINT,
        audit_id=BIGINT,
        referral_request_received_date=DATE,
        therapy_session_first_date=DATE,
        serv_disch_date=DATE,
        end_code=STRING,
        treatment_care_contact_count=INT,
        use_pathway_flag=STRING,
        completed_treatment_flag=STRING,
        recovery_flag=STRING,
        reliable_improvement_flag=STRING,
        not_caseness_flag=STRING,
        age_at_referral=INT,
    ),
    "care_contacts": schema_of(
        unique_care_contact_id=STRING,
        pathway_id=STRING,
        record_number=BIGINT,
        unique_submission_id=BIGINT,
        audit_id=BIGINT,
        care_cont_date=DATE,
        attend_or_dna_code=STRING,
        app_type=STRING,
        language_code_treat=STRING,
        interpreter_present_ind=STRING,
        duration_minutes=INT,
    ),
    "submission_flag_changes": schema_of(
        change_id=BIGINT,
        audit_id=BIGINT,
        changed_at=TIMESTAMP,
        is_latest=INT,
    ),
    "follow_ups": schema_of(
        follow_up_id=BIGINT,
        pathway_id=STRING,
        reviewed_on=DATE,
        intake_score=INT,
        english_level=INT,
        recovered=BOOLEAN,
    ),
}

REPORT_SOURCES = (
    "submissions",
    "referrals",
    "patients",
    "care_contacts",
    "language_codes",
)

# Fact tables, in which each row belongs to a submission version.
FACT_SOURCES = ("referrals", "care_contacts")

# The five reports do not read these columns, so they are required only by the jobs that use them.
OPTIONAL_COLUMNS = {
    "submissions": ("provider_id", "submitted_at"),
    "patients": ("person_id",),
    "referrals": ("age_at_referral",),
    "care_contacts": ("duration_minutes",),
}
