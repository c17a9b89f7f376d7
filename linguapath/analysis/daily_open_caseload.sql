WITH days AS (
    SELECT CAST(unnest(generate_series(first_start, last_end, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT
    d.day,
    d.cohort,
    count(p.pathway_id) AS open_pathways,
    count(*) FILTER (WHERE p.received_on = d.day) AS started,
    count(*) FILTER (WHERE p.last_day = d.day) AS ended
FROM (SELECT day, unnest(['Eng', 'NotEng']) AS cohort FROM days) d
LEFT JOIN pathway p ON p.cohort = d.cohort AND d.day BETWEEN p.received_on AND p.last_day
GROUP BY ALL
