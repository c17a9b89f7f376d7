WITH report_window AS (
    SELECT period_start
    FROM submission
    WHERE period_start BETWEEN (SELECT last_start - INTERVAL 1 MONTH - INTERVAL 1 MONTH FROM span)
        AND (SELECT last_start - INTERVAL 1 MONTH FROM span)
)
$report_measures
