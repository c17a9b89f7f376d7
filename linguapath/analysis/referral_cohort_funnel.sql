SELECT
    CAST(date_trunc('month', p.received_on) AS DATE) AS referral_month,
    p.cohort,
    count(DISTINCT pathway_id) AS referred,
    count(DISTINCT pathway_id) FILTER (WHERE p.first_therapy_on IS NOT NULL) AS treated,
    count(DISTINCT pathway_id) FILTER (
        WHERE p.first_therapy_on IS NOT NULL AND r.discharged_on IS NOT NULL AND is_completed
    ) AS completed,
    count(DISTINCT pathway_id) FILTER (
        WHERE p.first_therapy_on IS NOT NULL AND r.discharged_on IS NOT NULL AND is_completed AND is_recovered
    ) AS recovered,
    count(DISTINCT pathway_id) FILTER (WHERE p.first_therapy_on IS NULL AND r.discharged_on IS NOT NULL)
        AS left_untreated
FROM pathway p
JOIN pathway_row r USING (pathway_id)
WHERE p.received_on >= (SELECT first_start FROM span)
GROUP BY ALL
