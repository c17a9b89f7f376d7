WITH durations AS (
    SELECT cohort, first_therapy_on, CAST(coalesce(first_therapy_on, last_day) - received_on AS INT) AS wait_days
    FROM pathway
    WHERE received_on >= (SELECT first_start FROM span) AND wait_days >= 0
),
steps AS (
    SELECT
        cohort,
        wait_days,
        (SELECT count(*) FROM durations x WHERE x.cohort = d.cohort AND x.wait_days >= d.wait_days) AS at_risk,
        count(*) AS treated
    FROM durations d
    WHERE first_therapy_on IS NOT NULL
    GROUP BY cohort, wait_days
)
SELECT *, product(1 - treated / at_risk) OVER (PARTITION BY cohort ORDER BY wait_days) AS still_waiting FROM steps
