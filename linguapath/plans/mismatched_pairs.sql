SELECT
    r.period_start,
    r.month,
    r.pathway_id,
    c.contact_id AS unique_care_contact_id,
    c.contact_date AS care_cont_date,
    wanted.name AS preferred_lang,
    used.name AS treatment_lang,
    i.label AS interpreter
FROM usable_referral r
JOIN contact c ON c.pathway_id = r.pathway_id AND c.audit_id = r.audit_id
LEFT JOIN language wanted ON wanted.code = r.preferred
LEFT JOIN language used ON used.code = c.treatment
LEFT JOIN interpreter_label i ON i.code = c.interpreter
WHERE c.is_session AND c.treatment <> r.preferred AND c.contact_date BETWEEN r.period_start AND r.period_end
