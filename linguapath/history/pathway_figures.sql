WITH waits AS ($first_and_second_waits)
SELECT pathway_id, cohort, 'first_wait_days' AS figure, CAST(first_wait_days AS VARCHAR) AS value FROM waits
UNION ALL
SELECT pathway_id, cohort, 'second_wait_days', CAST(second_wait_days AS VARCHAR) FROM waits
UNION ALL
SELECT pathway_id, NULL, 'majority', coalesce(majority, 'Unnamed') FROM ($pathway_majority_language)
