SELECT CAST(1 AS BIGINT) AS release, * FROM ($last_months_measures)
UNION ALL
SELECT 2, * FROM ($refresh_all_reports)
