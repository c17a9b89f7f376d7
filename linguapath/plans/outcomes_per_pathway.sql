WITH classed AS (
    SELECT * FROM ($classed_courses) WHERE pathway_id IS NOT NULL
),
commonest AS (
    SELECT month, pathway_id, language_treated AS class
    FROM classed
    WHERE contact_id IS NOT NULL
    GROUP BY month, pathway_id, language_treated
    QUALIFY row_number() OVER (PARTITION BY month, pathway_id ORDER BY count(DISTINCT contact_id) DESC, class) = 1
)
SELECT
    month,
    coalesce(class, 'Other') AS language_treated,
    count(DISTINCT pathway_id) AS finished,
    count(DISTINCT pathway_id) FILTER (WHERE is_recovered) AS recovered,
    count(DISTINCT pathway_id) FILTER (WHERE is_improved) AS improved,
    count(DISTINCT pathway_id) FILTER (WHERE is_not_case) AS not_caseness
FROM classed
LEFT JOIN commonest USING (month, pathway_id)
GROUP BY 1, 2
