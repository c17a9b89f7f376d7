SELECT
    r.pathway_id,
    r.received_on,
    c.contact_date AS first_treated_on,
    CAST(c.contact_date - r.received_on AS INT) AS wait_days
FROM usable_referral r
JOIN contact c ON c.pathway_id = r.pathway_id AND c.audit_id = r.audit_id
WHERE c.is_session AND r.received_on IS NOT NULL AND c.contact_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.pathway_id ORDER BY c.contact_date, r.received_on) = 1
