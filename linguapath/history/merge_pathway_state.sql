SELECT
    pathway_id,
    min(month) OVER (PARTITION BY pathway_id) AS first_month,
    max(month) OVER (PARTITION BY pathway_id) AS last_month,
    audit_id,
    received_on AS referral_request_received_date,
    first_therapy_on AS therapy_session_first_date,
    discharged_on AS serv_disch_date,
    stated_sessions AS treatment_care_contact_count
FROM pathway_row
QUALIFY row_number() OVER (
    PARTITION BY pathway_id
    ORDER BY period_start DESC, audit_id DESC, discharged_on DESC NULLS LAST,
        first_therapy_on DESC NULLS LAST, received_on DESC NULLS LAST, stated_sessions DESC NULLS LAST
) = 1
