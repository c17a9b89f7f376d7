WITH days AS (
    SELECT
        pathway_id,
        contact_date,
        bool_or(is_attended) AS came,
        min(interpreter) FILTER (WHERE is_attended AND needs_interpreter) AS best_cover
    FROM current_contact
    WHERE pathway_id IS NOT NULL AND contact_date IS NOT NULL AND regexp_full_match(attendance, '0?[3567]')
    GROUP BY ALL
),
followed AS (
    SELECT d.best_cover, arg_min(later.came, later.contact_date) AS came_next
    FROM days d
    LEFT JOIN days later ON later.pathway_id = d.pathway_id AND later.contact_date - d.contact_date BETWEEN 1 AND 90
    WHERE d.best_cover IS NOT NULL AND d.contact_date + 90 <= (SELECT last_end FROM span)
    GROUP BY d.pathway_id, d.contact_date, d.best_cover
)
SELECT
    label AS interpreter,
    count(*) AS visits,
    count(*) FILTER (WHERE came_next) AS attended_next,
    count(*) FILTER (WHERE NOT came_next) AS missed_next,
    count(*) FILTER (WHERE came_next IS NULL) AS not_seen_again,
    missed_next / nullif(attended_next + missed_next, 0) AS missed_rate
FROM followed
JOIN interpreter_label ON code = best_cover
GROUP BY label
