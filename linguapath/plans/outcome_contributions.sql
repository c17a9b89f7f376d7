SELECT
    month,
    language_treated,
    pathway_id,
    count(*) AS finished,
    count(*) FILTER (WHERE is_recovered) AS recovered,
    count(*) FILTER (WHERE is_improved) AS improved,
    count(*) FILTER (WHERE is_recovered AND is_improved) AS reliably_recovered,
    count(*) FILTER (WHERE is_not_case) AS not_caseness
FROM ($classed_courses)
WHERE pathway_id IS NOT NULL
GROUP BY ALL
