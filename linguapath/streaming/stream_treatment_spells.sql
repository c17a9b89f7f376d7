WITH days AS (
    SELECT *, contact_date - lag(contact_date) OVER (PARTITION BY pathway_id ORDER BY contact_date) AS gap
    FROM (SELECT DISTINCT pathway_id, contact_date FROM current_contact WHERE is_session)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT pathway_id, min(contact_date) AS first_date, max(contact_date) AS last_date, count(*) AS treatment_days
FROM (
    SELECT *, count(*) FILTER (WHERE gap > 28) OVER (PARTITION BY pathway_id ORDER BY contact_date) AS spell FROM days
)
GROUP BY pathway_id, spell
