SELECT
    pathway_id,
    min(period_end) AS first_breach,
    CAST(max(period_end - received_on) AS INT) AS longest_wait_days,
    CASE
        WHEN pathway_id IN (SELECT pathway_id FROM pathway_row WHERE first_therapy_on IS NOT NULL) THEN 'treated'
        WHEN pathway_id IN (SELECT pathway_id FROM pathway_row WHERE discharged_on IS NOT NULL) THEN 'discharged'
        ELSE 'waiting'
    END AS status
FROM pathway_row
WHERE period_end - received_on > 126
    AND (first_therapy_on IS NULL OR first_therapy_on > period_end)
    AND (discharged_on IS NULL OR discharged_on > period_end)
GROUP BY pathway_id
