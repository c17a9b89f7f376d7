SELECT key_column, key_value, count(*) AS estimated_rows
FROM (SELECT pathway_id, CAST(record_number AS VARCHAR) AS record_number FROM care_contacts)
    UNPIVOT (key_value FOR key_column IN (pathway_id, record_number))
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM care_contacts)
