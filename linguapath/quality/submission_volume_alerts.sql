WITH spans AS (
    SELECT
        provider_id,
        min(month) AS since,
        CASE WHEN merged_into IS NULL THEN (SELECT last_month FROM span) ELSE max(month) END AS till
    FROM submission
    LEFT JOIN providers USING (provider_id)
    GROUP BY provider_id, merged_into
),
expected AS (
    SELECT provider_id, CAST(unnest(generate_series(since, till, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
),
volumes AS (
    SELECT
        *,
        EXISTS (SELECT * FROM submission x WHERE is_latest AND x.provider_id = e.provider_id AND x.month = e.month) AS sent,
        (SELECT count(DISTINCT pathway_id) FROM referral x WHERE is_latest AND x.provider_id = e.provider_id AND x.month = e.month)
            AS pathways
    FROM expected e
)
SELECT
    provider_id,
    month,
    pathways,
    median(pathways) OVER (PARTITION BY provider_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS baseline,
    CASE
        WHEN NOT sent THEN 'missing'
        WHEN pathways < baseline / 2 THEN 'low'
        WHEN pathways > baseline * 2 THEN 'high'
        ELSE 'ok'
    END AS status
FROM volumes
