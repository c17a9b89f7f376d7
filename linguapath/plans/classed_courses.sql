SELECT
    r.*,
    c.contact_id,
    coalesce(
        CASE c.treatment = r.preferred
            WHEN false THEN 'Non-Preferred Language'
            WHEN true THEN MAP {
                '1': 'Interpreter - Professional Interpreter',
                '2': 'Interpreter - Family member or friend',
                '3': 'Interpreter - Another Person',
                '4': 'Interpreter not required'
            }[c.interpreter]
        END,
        'Other'
    ) AS language_treated
FROM usable_referral r
LEFT JOIN contact c ON c.pathway_id = r.pathway_id AND c.audit_id = r.audit_id
WHERE r.is_completed AND r.discharged_now AND r.cohort = 'NotEng'
