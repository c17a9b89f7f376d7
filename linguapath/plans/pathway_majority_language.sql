WITH votes AS (
    SELECT DISTINCT c.pathway_id, c.contact_id, c.contact_date, wanted.name AS wanted, used.name AS used
    FROM current_contact c
    JOIN language wanted ON wanted.code = c.preferred
    JOIN language used ON used.code = c.treatment
    WHERE c.is_session AND c.pathway_id IS NOT NULL
),
tallies AS (
    SELECT pathway_id, wanted = used AS same, count(contact_id) AS weight FROM votes GROUP BY ALL
)
SELECT
    pathway_id,
    coalesce(max(weight) FILTER (WHERE same), 0) AS preferred_contacts,
    coalesce(max(weight) FILTER (WHERE NOT same), 0) AS other_contacts,
    coalesce(max(weight) FILTER (WHERE same IS NULL), 0) AS unnamed_contacts,
    CASE first(same ORDER BY weight DESC, same NULLS FIRST)
        WHEN true THEN 'Preferred Language'
        WHEN false THEN 'Not Preferred Language'
    END AS majority
FROM tallies
GROUP BY pathway_id
