WITH checked AS (
    SELECT
        r.*,
        list_transform(
            [use_pathway_flag, completed_treatment_flag, recovery_flag, reliable_improvement_flag, not_caseness_flag],
            lambda flag: lower(rtrim(flag, ' '))
        ) AS flags,
        s.audit_id IS NOT NULL AS has_submission,
        p.record_number IS NOT NULL AS has_patient
    FROM referrals r
    LEFT JOIN submissions s ON s.audit_id = r.audit_id AND s.unique_submission_id = r.unique_submission_id
    LEFT JOIN patients p ON p.record_number = r.record_number
)
SELECT * FROM (
    SELECT
        pathway_id,
        record_number,
        unique_submission_id,
        audit_id,
        concat_ws(
            ',',
            CASE WHEN pathway_id IS NULL THEN 'no_pathway' END,
            CASE WHEN NOT has_submission THEN 'no_submission' END,
            CASE WHEN NOT has_patient THEN 'no_patient' END,
            CASE WHEN referral_request_received_date IS NULL THEN 'no_received_date' END,
            CASE WHEN therapy_session_first_date < referral_request_received_date THEN 'treated_early' END,
            CASE WHEN serv_disch_date < referral_request_received_date THEN 'discharged_early' END,
            CASE WHEN len(list_filter(flags, lambda flag: flag NOT IN ('true', 'false'))) > 0 THEN 'bad_flag' END,
            CASE WHEN rtrim(end_code, ' ') NOT IN (SELECT code FROM end_code_label) THEN 'bad_end_code' END,
            CASE WHEN flags[2] = 'true' AND serv_disch_date IS NULL THEN 'completed_open' END,
            CASE WHEN flags[3] = 'true' AND flags[5] = 'true' THEN 'recovered_not_case' END
        ) AS reasons
    FROM checked
)
WHERE reasons <> ''
