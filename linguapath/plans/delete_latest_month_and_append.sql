WITH counts AS (
    SELECT
        month,
        preferred AS language_code,
        count(DISTINCT pathway_id) AS referred,
        date_diff('month', (SELECT last_month FROM span), month) AS month_offset
    FROM pathway_row
    WHERE received_now AND preferred IS NOT NULL
    GROUP BY month, preferred
),
first_run AS (
    SELECT * FROM counts WHERE month_offset IN (-4, -3)
),
second_run AS (
    SELECT * FROM first_run WHERE month < (SELECT max(month) FROM first_run)
    UNION ALL SELECT * FROM counts WHERE month_offset IN (-3, -2)
),
third_run AS (
    SELECT * FROM second_run WHERE month < (SELECT max(month) FROM second_run)
    UNION ALL SELECT * FROM counts WHERE month_offset IN (-3, -2)
),
fourth_run AS (
    SELECT * FROM third_run WHERE month < (SELECT max(month) FROM third_run)
    UNION ALL SELECT * FROM counts WHERE month_offset IN (-1, 0)
)
SELECT month, language_code, referred, count(*) AS copies FROM fourth_run GROUP BY ALL
