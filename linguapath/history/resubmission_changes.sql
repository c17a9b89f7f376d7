WITH contents AS (
    SELECT
        unique_submission_id,
        version,
        contact_id,
        list_sort(list(DISTINCT
            (pathway_id, contact_date, attendance, appointment_type, treatment, interpreter, duration_minutes)
        )) AS content
    FROM contact
    WHERE version IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY ALL
),
differences AS (
    SELECT
        unique_submission_id,
        version,
        contact_id,
        CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
            AS change
    FROM contents later
    FULL JOIN (SELECT * REPLACE (version + 1 AS version) FROM contents) earlier
        USING (unique_submission_id, version, contact_id)
    WHERE later.content IS DISTINCT FROM earlier.content
)
SELECT s.audit_id, d.contact_id AS unique_care_contact_id, previous.audit_id AS previous_audit_id, d.change
FROM differences d
JOIN submission s USING (unique_submission_id, version)
JOIN submission previous
    ON previous.unique_submission_id = s.unique_submission_id AND previous.version = s.version - 1
