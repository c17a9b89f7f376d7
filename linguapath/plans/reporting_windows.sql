WITH bounds AS (
    SELECT
        CAST(unnest(range(-12, 1)) AS INT) AS month_offset, last_start, last_end
    FROM span
),
windows AS (
    SELECT
        month_offset,
        CAST(last_start + to_months(month_offset) - INTERVAL 1 MONTH AS DATE) AS window_start,
        CAST(last_start + to_months(month_offset) AS DATE) AS period_start,
        last_day(last_end + to_months(month_offset)) AS period_end
    FROM bounds
)
SELECT
    *,
    (SELECT count(*) FROM submission x WHERE is_latest AND x.period_start BETWEEN w.window_start AND w.period_start)
        AS current_submissions,
    (SELECT count(*) FROM referral x WHERE is_latest AND x.period_start BETWEEN w.window_start AND w.period_start)
        AS referral_rows,
    (SELECT count(*) FROM contact x WHERE is_latest AND x.period_start BETWEEN w.window_start AND w.period_start)
        AS contact_rows
FROM windows w
