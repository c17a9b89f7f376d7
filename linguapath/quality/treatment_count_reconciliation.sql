WITH stated AS (
    SELECT
        pathway_id,
        max(discharged_on) AS discharged_on,
        max(stated_sessions) AS stated_count,
        min(first_therapy_on) AS stated_first
    FROM pathway_row
    WHERE discharged_now AND received_on >= (SELECT first_start FROM span)
    GROUP BY pathway_id
)
SELECT
    s.pathway_id,
    s.discharged_on,
    s.stated_count,
    count(DISTINCT c.contact_id) AS counted,
    s.stated_first,
    min(c.contact_date) AS counted_first
FROM stated s
LEFT JOIN (SELECT * FROM current_contact WHERE is_session AND contact_id IS NOT NULL) c
    ON c.pathway_id = s.pathway_id AND c.contact_date <= s.discharged_on
GROUP BY s.pathway_id, s.discharged_on, s.stated_count, s.stated_first
HAVING stated_count IS DISTINCT FROM counted OR stated_first IS DISTINCT FROM counted_first
