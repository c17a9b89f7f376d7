SELECT
    step,
    step_name,
    count(reached) AS rows_kept,
    coalesce(lag(count(reached)) OVER (ORDER BY step) - count(reached), 0) AS rows_lost,
    count(DISTINCT pathway_id) AS pathways
FROM steps
LEFT JOIN tested ON reached >= step
GROUP BY step, step_name
