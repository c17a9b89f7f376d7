-- The cleaned and linked tables from which the SQL definition of every job starts.
WITH submission AS (
    SELECT
        audit_id,
        unique_submission_id,
        provider_id,
        reporting_period_start_date AS period_start,
        reporting_period_end_date AS period_end,
        CAST(date_trunc('month', reporting_period_start_date) AS DATE) AS month,
        is_latest = 1 AS is_latest,
        make_timestamp(epoch_us(submitted_at)) AS submitted_at,
        row_number() OVER (PARTITION BY unique_submission_id ORDER BY submitted_at, audit_id) AS version,
        count(*) OVER (PARTITION BY unique_submission_id) AS versions
    FROM submissions
),
span AS (
    SELECT
        min(period_start) AS first_start,
        max(period_start) AS last_start,
        max(period_end) AS last_end,
        max(month) AS last_month
    FROM submission
),
report_window AS (
    SELECT DISTINCT period_start FROM submission WHERE period_start >= (SELECT last_start - INTERVAL 1 MONTH FROM span)
),
language AS (
    SELECT DISTINCT lower(rtrim(language_code, ' ')) AS code, language_name AS name
    FROM language_codes
),
patient AS (
    SELECT
        record_number,
        person_id,
        lower(rtrim(language_code_preferred, ' ')) AS preferred,
        CASE WHEN preferred = 'en' THEN 'Eng' WHEN preferred <> 'en' THEN 'NotEng' END AS cohort
    FROM patients
),
referral AS (
    SELECT
        r.pathway_id,
        r.record_number,
        r.unique_submission_id,
        r.audit_id,
        r.referral_request_received_date AS received_on,
        r.therapy_session_first_date AS first_therapy_on,
        r.serv_disch_date AS discharged_on,
        lower(rtrim(r.end_code, ' ')) AS end_code,
        r.treatment_care_contact_count AS stated_sessions,
        r.age_at_referral AS age,
        lower(rtrim(r.use_pathway_flag, ' ')) IS NOT DISTINCT FROM 'true' AS is_usable,
        lower(rtrim(r.completed_treatment_flag, ' ')) IS NOT DISTINCT FROM 'true' AS is_completed,
        lower(rtrim(r.recovery_flag, ' ')) IS NOT DISTINCT FROM 'true' AS is_recovered,
        lower(rtrim(r.reliable_improvement_flag, ' ')) IS NOT DISTINCT FROM 'true' AS is_improved,
        lower(rtrim(r.not_caseness_flag, ' ')) IS NOT DISTINCT FROM 'true' AS is_not_case,
        s.* EXCLUDE (audit_id, unique_submission_id),
        coalesce(received_on BETWEEN s.period_start AND s.period_end, false) AS received_now,
        coalesce(first_therapy_on BETWEEN s.period_start AND s.period_end, false) AS treated_now,
        coalesce(discharged_on BETWEEN s.period_start AND s.period_end, false) AS discharged_now,
        coalesce(discharged_now AND is_completed AND stated_sessions > 2, false) AS finished_now,
        p.record_number IS NOT NULL AS has_patient,
        p.* EXCLUDE (record_number)
    FROM referrals r
    LEFT JOIN submission s ON s.audit_id = r.audit_id AND s.unique_submission_id = r.unique_submission_id
    LEFT JOIN patient p ON p.record_number = r.record_number
),
usable_referral AS (
    SELECT * FROM referral WHERE is_latest AND is_usable
),
pathway_row AS (
    SELECT * FROM usable_referral WHERE pathway_id IS NOT NULL
),
completed_course AS (
    SELECT * FROM pathway_row WHERE is_completed AND discharged_now
),
pathway AS (
    SELECT
        pathway_id,
        arg_max(cohort, record_number) FILTER (WHERE cohort IS NOT NULL) AS cohort,
        min(received_on) AS received_on,
        min(first_therapy_on) AS first_therapy_on,
        max(discharged_on) AS discharged_on,
        coalesce(max(discharged_on), max(period_end)) AS last_day
    FROM pathway_row
    GROUP BY pathway_id
    HAVING count(cohort) > 0
),
contact AS (
    SELECT
        c.unique_care_contact_id AS contact_id,
        c.pathway_id,
        c.record_number,
        c.unique_submission_id,
        c.audit_id,
        c.care_cont_date AS contact_date,
        lower(rtrim(c.attend_or_dna_code, ' ')) AS attendance,
        lower(rtrim(c.app_type, ' ')) AS appointment_type,
        lower(rtrim(c.language_code_treat, ' ')) AS treatment,
        lower(rtrim(c.interpreter_present_ind, ' ')) AS interpreter,
        c.duration_minutes,
        regexp_full_match(attendance, '0?[56]') AS is_attended,
        is_attended AND regexp_full_match(appointment_type, '[0 ]?[235]') AS is_session,
        interpreter IN ('1', '2', '3', '5') AS needs_interpreter,
        s.* EXCLUDE (audit_id, unique_submission_id),
        p.record_number IS NOT NULL AS has_patient,
        p.* EXCLUDE (record_number)
    FROM care_contacts c
    LEFT JOIN submission s ON s.audit_id = c.audit_id AND s.unique_submission_id = c.unique_submission_id
    LEFT JOIN patient p ON p.record_number = c.record_number
),
current_contact AS (
    SELECT * FROM contact WHERE is_latest
),
-- Published label of each interpreter code.
interpreter_label (code, label) AS (
    VALUES
        ('1', 'Yes - Professional interpreter'),
        ('2', 'Yes - Family member or friend'),
        ('3', 'Yes - Another Person'),
        ('4', 'No - Interpreter not required'),
        ('5', 'No - Interpreter was required but did not attend'),
        ('x', 'Not Known (Not Recorded)')
),
-- Published label of each discharge reason.
end_code_label (code, label) AS (
    VALUES
        ('10', 'Not suitable for IAPT service - no action taken or directed back to referrer'),
        ('11', 'Not suitable for IAPT service - signposted elsewhere with mutual agreement of patient'),
        ('12', 'Discharged by mutual agreement following advice and support'),
        ('13', 'Referred to another therapy service by mutual agreement'),
        ('14', 'Suitable for IAPT service, but patient declined treatment that was offered'),
        ('16', 'Incomplete Assessment (Patient dropped out)'),
        ('17', 'Deceased (Seen but not taken on for a course of treatment)'),
        ('40', 'Other'),
        ('42', 'Other'),
        ('43', 'Other'),
        ('44', 'Other'),
        ('46', 'Mutually agreed completion of treatment'),
        ('47', 'Termination of treatment earlier than Care Professional planned'),
        ('48', 'Termination of treatment earlier than patient requested'),
        ('49', 'Deceased (Seen and taken on for a course of treatment)'),
        ('50', 'Not assessed'),
        ('95', 'Not Known (Seen but not taken on for a course of treatment)'),
        ('96', 'Not Known (Seen and taken on for a course of treatment)')
)
