WITH last_rows AS (
    SELECT *
    FROM referral
    WHERE is_latest AND pathway_id IS NOT NULL
    QUALIFY month = max(month) OVER (PARTITION BY pathway_id)
),
still_open AS (
    SELECT pathway_id, min(provider_id) AS provider_id, month AS last_month, count(first_therapy_on) > 0 AS treated
    FROM last_rows
    GROUP BY pathway_id, month
    HAVING count(discharged_on) = 0
)
SELECT o.pathway_id, o.provider_id, o.last_month, count(DISTINCT s.month) AS months_missed, o.treated
FROM still_open o
JOIN submission s ON s.provider_id = o.provider_id AND s.is_latest AND s.month > o.last_month
GROUP BY ALL
