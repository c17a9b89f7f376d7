WITH as_now AS ($backfill_all_reports),
as_first_sent AS (
    WITH usable_referral AS (SELECT * FROM referral WHERE version = 1 AND is_usable),
    completed_course AS (
        SELECT * FROM usable_referral WHERE pathway_id IS NOT NULL AND is_completed AND discharged_now
    ),
    current_contact AS (SELECT * FROM contact WHERE version = 1)
    SELECT * FROM ($backfill_all_reports)
)
SELECT report, month, label, measure, f.value AS first_value, n.value AS current_value, n.value - f.value AS revision
FROM as_first_sent f
FULL JOIN as_now n USING (report, month, label, measure)
WHERE f.value IS DISTINCT FROM n.value
