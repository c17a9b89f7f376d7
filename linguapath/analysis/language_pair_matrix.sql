WITH pairs AS (
    SELECT
        *,
        CASE WHEN preferred IN (SELECT code FROM language) THEN preferred ELSE 'unknown' END AS preferred_code,
        CASE WHEN treatment IN (SELECT code FROM language) THEN treatment ELSE 'unknown' END AS treatment_code
    FROM current_contact
    WHERE is_session AND contact_id IS NOT NULL AND pathway_id IS NOT NULL
)
SELECT
    preferred_code,
    treatment_code,
    count(DISTINCT contact_id) AS contacts,
    count(DISTINCT pathway_id) AS pathways,
    count(DISTINCT contact_id) FILTER (WHERE interpreter IN ('1', '2', '3')) AS interpreted,
    contacts / sum(contacts) OVER (PARTITION BY preferred_code) AS share
FROM pairs
GROUP BY preferred_code, treatment_code
