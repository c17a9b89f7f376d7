WITH needs AS (
    SELECT DISTINCT provider_id, contact_id, contact_date, interpreter
    FROM current_contact
    WHERE is_attended AND needs_interpreter AND contact_id IS NOT NULL AND contact_date IS NOT NULL
)
SELECT
    provider_id,
    CAST(date_trunc('week', contact_date) AS DATE) AS week_start,
    count(*) AS needed,
    count(*) FILTER (WHERE interpreter = '1') AS professional,
    count(*) FILTER (WHERE interpreter = '5') AS absent,
    absent / needed AS absent_share
FROM needs
GROUP BY 1, 2
