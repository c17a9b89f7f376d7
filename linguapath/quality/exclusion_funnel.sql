WITH steps AS (
    SELECT
        CAST(unnest(range(1, 9)) AS INT) AS step,
        unnest(['all', 'has_submission', 'current', 'usable', 'has_patient', 'has_code', 'has_name', 'in_window'])
            AS step_name
),
tested AS (
    SELECT
        pathway_id,
        CASE
            WHEN version IS NULL THEN 1
            WHEN is_latest IS NOT TRUE THEN 2
            WHEN NOT is_usable THEN 3
            WHEN NOT has_patient THEN 4
            WHEN preferred IS NULL THEN 5
            WHEN preferred NOT IN (SELECT code FROM language WHERE name IS NOT NULL) THEN 6
            WHEN period_start NOT IN (FROM report_window) THEN 7
            ELSE 8
        END AS reached
    FROM referral
)
$funnel_counts
