WITH bookings AS (
    SELECT DISTINCT contact_id, contact_date, preferred, ltrim(attendance, '0') AS digit
    FROM current_contact
    WHERE regexp_full_match(attendance, '0?[2-7]')
)
SELECT
    preferred AS language_code,
    CAST(date_trunc('quarter', contact_date) AS DATE) AS quarter,
    count(*) AS booked,
    count(*) FILTER (WHERE digit IN ('5', '6')) AS attended,
    count(*) FILTER (WHERE digit IN ('3', '7')) AS missed,
    count(*) FILTER (WHERE digit = '2') AS patient_cancelled,
    count(*) FILTER (WHERE digit = '4') AS provider_cancelled,
    missed / nullif(attended + missed, 0) AS missed_rate
FROM bookings
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2
