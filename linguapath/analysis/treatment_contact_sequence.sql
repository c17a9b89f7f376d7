SELECT
    pathway_id,
    row_number() OVER in_order AS session_number,
    contact_id AS unique_care_contact_id,
    contact_date AS care_cont_date,
    CAST(contact_date - lag(contact_date) OVER in_order AS INT) AS days_since_previous,
    CAST(contact_date - min(contact_date) OVER in_order AS INT) AS days_since_first
FROM (SELECT DISTINCT pathway_id, contact_id, contact_date FROM current_contact WHERE is_session)
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_order AS (PARTITION BY pathway_id ORDER BY contact_date, contact_id)
