WITH pairs AS (
    SELECT DISTINCT
        r.cohort, r.pathway_id, c.contact_id, r.received_on, c.contact_date,
        r.month, r.period_start, r.period_end, l.name
    FROM usable_referral r
    JOIN contact c ON c.pathway_id = r.pathway_id AND c.audit_id = r.audit_id
    LEFT JOIN language l ON l.code = r.preferred
    WHERE c.is_session AND r.cohort IS NOT NULL
)
SELECT
    *,
    CAST(contact_date - received_on AS INT) AS wait,
    row_number() OVER (
        PARTITION BY pathway_id, cohort
        ORDER BY contact_date NULLS FIRST, period_start, contact_id NULLS FIRST, received_on NULLS FIRST, period_end
    ) AS number
FROM pairs
