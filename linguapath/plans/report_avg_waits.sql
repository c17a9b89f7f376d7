SELECT
    month,
    'National' AS level,
    round(avg(wait) FILTER (WHERE cohort = 'NotEng' AND number = 1)) + 0.0 AS avg_wait_to_first_not_eng,
    round(avg(wait) FILTER (WHERE cohort = 'NotEng' AND number = 2)) + 0.0
        - avg_wait_to_first_not_eng AS avg_wait_to_second_not_eng,
    round(avg(wait) FILTER (WHERE cohort = 'Eng' AND number = 1)) + 0.0 AS avg_wait_to_first_eng,
    round(avg(wait) FILTER (WHERE cohort = 'Eng' AND number = 2)) + 0.0
        - avg_wait_to_first_eng AS avg_wait_to_second_eng
FROM ($numbered_contacts)
WHERE contact_date BETWEEN period_start AND period_end
    AND period_start IN (FROM report_window)
GROUP BY month
HAVING bool_or(cohort = 'Eng' AND number = 1)
