WITH courses AS (
    SELECT provider_id, cohort, CAST(bool_or(is_recovered) AS INT) AS better
    FROM completed_course
    WHERE cohort IS NOT NULL AND NOT is_not_case
    GROUP BY provider_id, cohort, pathway_id
)
SELECT
    provider_id,
    count(*) FILTER (WHERE cohort = 'Eng') AS cases_eng,
    count(*) FILTER (WHERE cohort = 'NotEng') AS cases_not_eng,
    avg(better) FILTER (WHERE cohort = 'Eng') AS rate_eng,
    avg(better) FILTER (WHERE cohort = 'NotEng') AS rate_not_eng,
    rate_not_eng - rate_eng AS gap,
    CASE WHEN gap IS NOT NULL AND min(better) < max(better)
        THEN gap / sqrt(avg(better) * (1 - avg(better)) * (1 / cases_eng + 1 / cases_not_eng))
    END AS z_score
FROM courses
GROUP BY provider_id
