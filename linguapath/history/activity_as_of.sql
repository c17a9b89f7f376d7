WITH in_force AS (
    SELECT a.as_of_month, s.*
    FROM (SELECT DISTINCT CAST(date_trunc('month', submitted_at) AS DATE) AS as_of_month FROM submission) a
    JOIN submission s ON s.submitted_at < a.as_of_month + INTERVAL 1 MONTH
    QUALIFY s.version = max(s.version) OVER (PARTITION BY a.as_of_month, s.unique_submission_id)
)
SELECT
    f.as_of_month,
    f.month,
    count(DISTINCT f.audit_id) AS versions,
    count(DISTINCT (r.audit_id, r.pathway_id)) FILTER (WHERE received_now) AS referred,
    count(DISTINCT (r.audit_id, r.pathway_id)) FILTER (WHERE treated_now) AS accessed,
    count(DISTINCT (r.audit_id, r.pathway_id)) FILTER (WHERE discharged_now) AS discharged
FROM in_force f
LEFT JOIN (SELECT * FROM referral WHERE is_usable AND pathway_id IS NOT NULL) r USING (unique_submission_id, audit_id)
GROUP BY ALL
