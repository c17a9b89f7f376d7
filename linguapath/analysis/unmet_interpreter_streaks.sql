WITH dates AS (
    SELECT pathway_id, contact_date, min(interpreter) = '5' AS unmet
    FROM current_contact
    WHERE is_attended AND needs_interpreter AND pathway_id IS NOT NULL AND contact_date IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        count(*) FILTER (WHERE NOT unmet) OVER (PARTITION BY pathway_id ORDER BY contact_date) AS met_so_far,
        max(contact_date) OVER (PARTITION BY pathway_id) AS final_date
    FROM dates
)
SELECT
    pathway_id,
    min(contact_date) AS first_date,
    max(contact_date) AS last_date,
    count(*) AS unmet_dates,
    last_date < final_date AS resolved
FROM marked
WHERE unmet
GROUP BY pathway_id, met_so_far, final_date
HAVING unmet_dates >= 2
