WITH gaps AS (
    SELECT
        cohort,
        row_number() OVER in_order AS number,
        CAST(contact_date - lag(contact_date) OVER in_order AS INT) AS gap
    FROM (SELECT DISTINCT pathway_id, cohort, contact_date FROM current_contact WHERE is_session)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY pathway_id, cohort ORDER BY contact_date)
)
SELECT
    cohort,
    CAST(least(number, 10) AS INT) AS session_number,
    count(*) AS gaps,
    avg(gap) AS mean_days,
    count(*) FILTER (WHERE gap > 28) AS over_28_days,
    count(*) FILTER (WHERE gap > 90) AS over_90_days,
    max(gap) AS longest_days
FROM gaps
WHERE number > 1
GROUP BY ALL
