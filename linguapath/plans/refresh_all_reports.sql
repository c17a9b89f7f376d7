SELECT * FROM ($last_months_measures) WHERE month < (SELECT last_month - INTERVAL 1 MONTH FROM span)
UNION ALL
SELECT * FROM ($report_measures)
