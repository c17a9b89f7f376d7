$report_measures
