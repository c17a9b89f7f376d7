WITH report_window AS (
    SELECT period_start FROM submission
)
$report_measures
