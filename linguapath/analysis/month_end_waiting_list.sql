SELECT
    month,
    provider_id,
    cohort,
    count(DISTINCT pathway_id) AS waiting,
    count(DISTINCT pathway_id) FILTER (WHERE period_end - received_on > 42) AS over_6_weeks,
    count(DISTINCT pathway_id) FILTER (WHERE period_end - received_on > 126) AS over_18_weeks,
    CAST(max(period_end - received_on) AS INT) AS longest_days
FROM pathway_row
WHERE cohort IS NOT NULL
    AND received_on <= period_end
    AND (first_therapy_on IS NULL OR first_therapy_on > period_end)
    AND (discharged_on IS NULL OR discharged_on > period_end)
GROUP BY ALL
