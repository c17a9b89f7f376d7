SELECT
    unique_submission_id,
    audit_id,
    count(*) AS stored_rows,
    count(DISTINCT contact_id) AS contact_ids,
    min(contact_date) AS first_date,
    max(contact_date) AS last_date
FROM contact
WHERE version = versions
GROUP BY ALL
