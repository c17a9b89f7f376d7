WITH last_change AS (
    FROM submission_flag_changes
    QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY changed_at DESC, change_id DESC) = 1
),
accepted AS (
    SELECT audit_id FROM last_change WHERE is_latest = 1
),
landed AS (
    SELECT pathway_id, count(*) AS stored_rows, max(audit_id) AS last_audit_id
    FROM (SELECT DISTINCT * FROM care_contacts)
    JOIN submission USING (unique_submission_id, audit_id)
    WHERE audit_id IN (FROM accepted)
    GROUP BY pathway_id
),
pathway_row AS (
    FROM referral
    WHERE version IS NOT NULL AND audit_id IN (FROM accepted) AND is_usable AND pathway_id IS NOT NULL
)
SELECT pathway_id, coalesce(stored_rows, 0) AS stored_rows, last_audit_id, first_breach, longest_wait_days, status
FROM landed
FULL JOIN ($stream_long_wait_alerts) USING (pathway_id)
