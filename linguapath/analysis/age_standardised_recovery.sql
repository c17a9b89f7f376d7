WITH courses AS (
    SELECT
        preferred,
        CASE WHEN max(age) <= 25 THEN 1 WHEN max(age) <= 44 THEN 2 WHEN max(age) <= 64 THEN 3 ELSE 4 END AS band,
        bool_or(is_recovered) AS better
    FROM completed_course
    WHERE preferred IS NOT NULL AND NOT is_not_case AND age BETWEEN 16 AND 120
    GROUP BY preferred, pathway_id
)
SELECT
    preferred AS language_code,
    count(*) AS cases,
    count(*) FILTER (WHERE better) AS recovered,
    sum(national_rate) AS expected,
    recovered / nullif(expected, 0) AS standardised_ratio
FROM (SELECT *, avg(CAST(better AS INT)) OVER (PARTITION BY band) AS national_rate FROM courses)
GROUP BY preferred
