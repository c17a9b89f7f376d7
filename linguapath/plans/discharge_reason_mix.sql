WITH counts AS (
    SELECT month, cohort, coalesce(end_code, '') AS end_code, count(DISTINCT pathway_id) AS pathways
    FROM pathway_row
    WHERE discharged_now AND cohort IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    month,
    cohort,
    end_code,
    CASE
        WHEN end_code = '50' THEN 'Referred but not seen'
        WHEN regexp_full_match(end_code, '1[0-467]|95') THEN 'Seen but not taken on for a course of treatment'
        WHEN regexp_full_match(end_code, '4[6-9]|96') THEN 'Seen and taken on for a course of treatment'
        WHEN regexp_full_match(end_code, '4[0234]') THEN 'Other'
    END AS reason_group,
    e.label AS definition,
    pathways,
    pathways / sum(pathways) OVER (PARTITION BY month, cohort) AS share
FROM counts
LEFT JOIN end_code_label e ON e.code = end_code
