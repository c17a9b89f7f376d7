WITH RECURSIVE merger AS (
    SELECT provider_id, merged_into FROM providers WHERE merged_into IS NOT NULL
),
reachable (provider_id, reached) AS (
    SELECT * FROM merger
    UNION
    SELECT r.provider_id, m.merged_into FROM reachable r JOIN merger m ON m.provider_id = r.reached
),
successor AS (
    SELECT * FROM reachable WHERE reached NOT IN (SELECT provider_id FROM merger)
)
SELECT
    coalesce(reached, provider_id) AS successor_id,
    month,
    cohort,
    count(DISTINCT provider_id) AS senders,
    count(DISTINCT pathway_id) AS active,
    count(DISTINCT pathway_id) FILTER (WHERE received_now) AS referred
FROM pathway_row
LEFT JOIN successor USING (provider_id)
WHERE cohort IS NOT NULL
GROUP BY ALL
