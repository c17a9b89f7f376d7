WITH counts AS (
    SELECT preferred AS language_code, month, count(DISTINCT pathway_id) AS referred
    FROM pathway_row
    WHERE received_now AND preferred IN (SELECT code FROM language)
    GROUP BY ALL
),
calendar AS (
    SELECT
        language_code,
        CAST(unnest((SELECT generate_series(date_trunc('month', first_start), last_start, INTERVAL 1 MONTH) FROM span))
            AS DATE) AS month
    FROM (SELECT DISTINCT language_code FROM counts)
),
series AS (
    SELECT language_code, month, coalesce(referred, 0) AS referred
    FROM calendar
    LEFT JOIN counts USING (language_code, month)
)
SELECT
    *,
    CASE WHEN count(*) OVER recent = 3 THEN avg(referred) OVER recent END AS mean_3_months,
    lag(referred, 12) OVER (PARTITION BY language_code ORDER BY month) AS year_before,
    (referred - year_before) / nullif(year_before, 0) AS yearly_change
FROM series
WINDOW recent AS (PARTITION BY language_code ORDER BY month ROWS 2 PRECEDING)
