WITH finished AS ($refresh_all_reports),
stages AS (
    SELECT 'stopped' AS stage, * FROM finished WHERE report IN ('top_languages', 'avg_waits')
    UNION ALL
    SELECT 'stopped', * FROM ($last_months_measures) WHERE report NOT IN ('top_languages', 'avg_waits')
    UNION ALL
    SELECT 'resumed', * FROM finished
)
SELECT stage, report, month, count(DISTINCT label) AS stored_rows FROM stages GROUP BY ALL
