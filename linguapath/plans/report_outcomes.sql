SELECT
    month,
    'National' AS level,
    language_treated,
    count(pathway_id) FILTER (WHERE is_recovered) AS count_recovery,
    count(pathway_id) FILTER (WHERE is_improved) AS count_improvement,
    count(pathway_id) FILTER (WHERE is_recovered AND is_improved) AS count_reliable_recovery,
    nullif(count_recovery, 0) / nullif(count(pathway_id) FILTER (WHERE NOT is_not_case), 0) AS percentage_recovery,
    nullif(count_improvement, 0) / count(pathway_id) AS percentage_improvement,
    nullif(count_reliable_recovery, 0) / count(pathway_id) AS percentage_reliable_recovery
FROM ($classed_courses)
WHERE period_start IN (FROM report_window)
GROUP BY month, language_treated
