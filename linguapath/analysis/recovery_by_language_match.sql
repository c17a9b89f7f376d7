WITH courses AS (
    SELECT
        bool_or(r.is_recovered) AS better,
        count(DISTINCT c.contact_id) AS held,
        count(DISTINCT c.contact_id) FILTER (WHERE c.treatment = c.preferred) AS matching
    FROM completed_course r
    JOIN current_contact c USING (pathway_id)
    WHERE NOT r.is_not_case AND c.is_session AND c.contact_id IS NOT NULL AND c.treatment IS NOT NULL
        AND c.cohort = 'NotEng'
    GROUP BY pathway_id
)
SELECT
    CAST(least(held, 12) AS INT) AS sessions,
    CASE matching WHEN 0 THEN 'none' WHEN held THEN 'all' ELSE 'some' END AS language_match,
    count(*) AS cases,
    count(*) FILTER (WHERE better) AS recovered,
    recovered / cases AS recovery_rate
FROM courses
GROUP BY 1, 2
