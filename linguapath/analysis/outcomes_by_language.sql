WITH courses AS (
    SELECT preferred, bool_or(is_not_case) AS not_case, bool_or(is_recovered) AS better, bool_or(is_improved) AS improved
    FROM completed_course
    WHERE preferred IS NOT NULL
    GROUP BY preferred, pathway_id
),
rates AS (
    SELECT
        preferred AS language_code,
        count(*) AS finished,
        count(*) FILTER (WHERE NOT not_case) AS cases,
        count(*) FILTER (WHERE NOT not_case AND better) AS recovered,
        count(*) FILTER (WHERE improved) / finished AS improvement_rate,
        recovered / nullif(cases, 0) AS recovery_rate,
        1.96 ** 2 / nullif(cases, 0) AS shrink,
        sqrt(shrink * recovery_rate * (1 - recovery_rate) + shrink ** 2 / 4) AS margin
    FROM courses
    GROUP BY preferred
)
SELECT
    * EXCLUDE (shrink, margin),
    sign(recovery_rate) * abs(recovery_rate + shrink / 2 - margin) / (1 + shrink) AS recovery_low,
    (recovery_rate + shrink / 2 + margin) / (1 + shrink) AS recovery_high
FROM rates
