SELECT
    month,
    preferred AS language_code,
    count(DISTINCT pathway_id) FILTER (WHERE version = 1) AS first_count,
    count(DISTINCT pathway_id) FILTER (WHERE is_latest) AS current_count,
    count(DISTINCT pathway_id) - first_count AS added,
    count(DISTINCT pathway_id) - current_count AS removed
FROM referral
WHERE is_usable AND received_now AND pathway_id IS NOT NULL AND preferred IS NOT NULL AND (version = 1 OR is_latest)
GROUP BY month, preferred
