WITH steps AS (
    SELECT
        CAST(unnest(range(1, 10)) AS INT) AS step,
        unnest([
            'all', 'has_usable_referral', 'attended', 'treatment', 'in_period',
            'has_codes', 'other_language', 'known_interpreter', 'in_window'
        ]) AS step_name
),
tested AS (
    SELECT
        c.pathway_id,
        max(CASE
            WHEN r.pathway_id IS NULL THEN 1
            WHEN c.is_attended IS NOT TRUE THEN 2
            WHEN c.is_session IS NOT TRUE THEN 3
            WHEN (c.contact_date BETWEEN r.period_start AND r.period_end) IS NOT TRUE THEN 4
            WHEN c.treatment IS NULL OR r.preferred IS NULL THEN 5
            WHEN c.treatment = r.preferred THEN 6
            WHEN regexp_full_match(c.interpreter, '[1-5]') IS NOT TRUE THEN 7
            WHEN r.period_start NOT IN (FROM report_window) THEN 8
            ELSE 9
        END) AS reached
    FROM (SELECT *, row_number() OVER () AS line FROM contact) c
    LEFT JOIN pathway_row r ON r.pathway_id = c.pathway_id AND r.audit_id = c.audit_id
    GROUP BY c.line, c.pathway_id
)
$funnel_counts
