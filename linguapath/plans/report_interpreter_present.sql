WITH mismatches AS (
    SELECT DISTINCT * EXCLUDE (period_start)
    FROM ($mismatched_pairs)
    WHERE period_start IN (FROM report_window)
)
SELECT month, 'National' AS level, interpreter AS variable, count(unique_care_contact_id) AS count
FROM mismatches
WHERE interpreter IN (SELECT label FROM interpreter_label WHERE code <> 'x')
GROUP BY month, interpreter
