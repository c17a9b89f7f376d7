WITH lags AS (
    SELECT provider_id, CAST(date_diff('month', contact_date, min(period_start)) AS INT) AS lag_months
    FROM current_contact
    WHERE contact_id IS NOT NULL AND contact_date IS NOT NULL
    GROUP BY provider_id, contact_id, contact_date
)
SELECT
    provider_id,
    lag_months,
    count(*) AS contacts,
    count(*) / sum(count(*)) OVER (PARTITION BY provider_id) AS share,
    sum(count(*)) OVER (PARTITION BY provider_id ORDER BY lag_months)
        / sum(count(*)) OVER (PARTITION BY provider_id) AS cumulative_share
FROM lags
GROUP BY provider_id, lag_months
