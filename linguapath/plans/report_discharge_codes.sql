SELECT
    r.month,
    'National' AS level,
    m.majority AS variable,
    r.end_code,
    e.label AS definition,
    count(DISTINCT pathway_id) AS number_finishing_a_course_of_treatment
FROM completed_course r
JOIN ($pathway_majority_language) m USING (pathway_id)
JOIN end_code_label e ON e.code = r.end_code AND e.code <> '95'
WHERE r.period_start IN (FROM report_window)
GROUP BY ALL
