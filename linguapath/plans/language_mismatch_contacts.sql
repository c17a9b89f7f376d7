SELECT DISTINCT * EXCLUDE (period_start) FROM ($mismatched_pairs)
