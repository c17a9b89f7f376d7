WITH waits AS (
    SELECT DISTINCT pathway_id, preferred AS language_code, CAST(first_therapy_on - received_on AS INT) AS wait
    FROM pathway_row
    WHERE treated_now AND preferred IS NOT NULL AND received_on <= first_therapy_on
)
SELECT
    language_code,
    count(*) AS waits,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (WHERE wait <= 42) / count(*) AS within_6_weeks,
    count(*) FILTER (WHERE wait <= 126) / count(*) AS within_18_weeks
FROM waits
GROUP BY language_code
