SELECT
    month,
    cohort,
    count(DISTINCT (unique_submission_id, pathway_id)) AS active,
    count(DISTINCT (unique_submission_id, pathway_id)) FILTER (WHERE received_now) AS referred,
    count(DISTINCT (unique_submission_id, pathway_id)) FILTER (WHERE discharged_now) AS discharged
FROM referral
WHERE version = versions AND is_usable AND pathway_id IS NOT NULL AND cohort IS NOT NULL
GROUP BY ALL
