WITH judged AS (
    SELECT
        coalesce(provider_id, '') AS provider_id,
        CASE
            WHEN version IS NULL THEN 'no_submission'
            WHEN contact_id IS NULL THEN 'no_id'
            WHEN NOT EXISTS (SELECT * FROM referrals r WHERE r.pathway_id = c.pathway_id AND r.audit_id = c.audit_id)
                THEN 'no_referral'
            WHEN NOT has_patient THEN 'no_patient'
            WHEN contact_date IS NULL THEN 'no_date'
            WHEN contact_date > period_end THEN 'after_period'
            WHEN NOT regexp_full_match(coalesce(attendance, ''), '0?[2-7]') THEN 'bad_attendance'
            WHEN NOT regexp_full_match(interpreter, '[1-5x]') THEN 'bad_interpreter'
            ELSE 'valid'
        END AS verdict
    FROM contact c
)
SELECT provider_id, verdict, count(*) AS contact_rows FROM judged GROUP BY ALL
