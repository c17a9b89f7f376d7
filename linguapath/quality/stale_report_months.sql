WITH late AS (
    SELECT
        month,
        (SELECT count(*) FROM referral x WHERE x.is_latest AND x.audit_id = s.audit_id) AS referral_rows,
        (SELECT count(*) FROM contact x WHERE x.is_latest AND x.audit_id = s.audit_id) AS contact_rows
    FROM submission s
    WHERE is_latest AND EXISTS (
        SELECT * FROM submission x WHERE x.month > s.month + INTERVAL 1 MONTH AND x.submitted_at <= s.submitted_at
    )
)
SELECT
    month,
    CAST(date_diff('month', month, (SELECT last_month FROM span)) AS INT) AS lookback_needed,
    count(*) AS late_versions,
    CAST(sum(referral_rows) AS BIGINT) AS referral_rows,
    CAST(sum(contact_rows) AS BIGINT) AS contact_rows
FROM late
GROUP BY month
