SELECT
    c.unique_care_contact_id,
    count(*) AS copies,
    count(DISTINCT c) AS variants,
    CASE
        WHEN count(DISTINCT c.pathway_id) > 1 THEN 'several_pathways'
        WHEN count(DISTINCT s.period_start) > 1 THEN 'several_periods'
        WHEN count(DISTINCT c.audit_id) > 1 THEN 'several_submissions'
        WHEN variants > 1 THEN 'conflicting'
        ELSE 'exact'
    END AS kind
FROM care_contacts c
JOIN submission s ON s.audit_id = c.audit_id AND s.unique_submission_id = c.unique_submission_id
WHERE s.is_latest AND c.unique_care_contact_id IS NOT NULL
GROUP BY c.unique_care_contact_id
HAVING copies > 1
