SELECT
    month,
    provider_id,
    count(*) AS stored_rows,
    count(*) FILTER (WHERE care_cont_date < period_start) AS late_rows,
    count(*) FILTER (WHERE care_cont_date IS NULL) AS undated_rows
FROM (SELECT DISTINCT * FROM care_contacts)
JOIN submission USING (unique_submission_id, audit_id)
WHERE is_latest
GROUP BY ALL
