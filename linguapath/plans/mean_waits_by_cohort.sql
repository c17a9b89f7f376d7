SELECT
    month,
    cohort,
    count(*) FILTER (WHERE number = 1) AS first_contacts,
    round(avg(wait) FILTER (WHERE number = 1)) + 0.0 AS first_wait,
    round(avg(wait) FILTER (WHERE number = 2)) + 0.0 AS second_wait
FROM ($numbered_contacts)
WHERE number <= 2 AND contact_date BETWEEN period_start AND period_end
GROUP BY month, cohort
