SELECT
    CAST(date_trunc('quarter', month) AS DATE) AS quarter,
    provider_id,
    coalesce(l.code, 'unknown') AS language_code,
    count(DISTINCT pathway_id) FILTER (WHERE received_now) AS referred,
    count(DISTINCT pathway_id) FILTER (WHERE treated_now) AS accessed
FROM pathway_row r
LEFT JOIN language l ON l.code = r.preferred
WHERE received_now OR treated_now
GROUP BY ALL
