"""Constants for commonly used source column names."""

PERIOD_START = "reporting_period_start_date"
PERIOD_END = "reporting_period_end_date"

RECEIVED_ON = "referral_request_received_date"
FIRST_THERAPY_ON = "therapy_session_first_date"
DISCHARGED_ON = "serv_disch_date"
STATED_SESSIONS = "treatment_care_contact_count"
AGE = "age_at_referral"

USABLE = "use_pathway_flag"
COMPLETED = "completed_treatment_flag"
RECOVERED = "recovery_flag"
IMPROVED = "reliable_improvement_flag"
NOT_CASENESS = "not_caseness_flag"
REFERRAL_FLAGS = (USABLE, COMPLETED, RECOVERED, IMPROVED, NOT_CASENESS)

PREFERRED_CODE = "language_code_preferred"

CONTACT_ID = "unique_care_contact_id"
CONTACT_DATE = "care_cont_date"
ATTENDANCE_CODE = "attend_or_dna_code"
TREATMENT_CODE = "language_code_treat"
INTERPRETER_CODE = "interpreter_present_ind"

# Composite join key from a row to its submission.
SUBMISSION_KEY = ("unique_submission_id", "audit_id")

# Join key from a contact to its pathway's referral rows in the same submission version.
REFERRAL_KEY = ("pathway_id", "audit_id")
