WITH courses AS (
    SELECT
        pathway_id,
        arg_max(person_id, record_number) FILTER (WHERE person_id IS NOT NULL AND preferred IS NOT NULL) AS person,
        arg_max(cohort, record_number) FILTER (WHERE person_id IS NOT NULL AND preferred IS NOT NULL) AS cohort,
        min(received_on) AS started,
        max(discharged_on) AS ended,
        CASE
            WHEN bool_or(is_completed AND is_recovered) THEN 'recovered'
            WHEN bool_or(is_completed) THEN 'not_recovered'
            ELSE 'not_completed'
        END AS outcome
    FROM pathway_row
    GROUP BY pathway_id
    HAVING person IS NOT NULL
)
SELECT
    c.cohort,
    c.outcome,
    count(DISTINCT c.pathway_id) AS discharged,
    count(DISTINCT c.pathway_id) FILTER (WHERE later.pathway_id IS NOT NULL) AS returned,
    returned / discharged AS return_rate
FROM courses c
LEFT JOIN courses later
    ON later.person = c.person AND later.pathway_id <> c.pathway_id AND later.started - c.ended BETWEEN 1 AND 180
WHERE c.ended + 180 <= (SELECT last_end FROM span)
GROUP BY c.cohort, c.outcome
