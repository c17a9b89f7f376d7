SELECT DISTINCT * EXCLUDE (period_start) FROM ($activity_marks)
