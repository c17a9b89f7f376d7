WITH sized AS (
    SELECT
        *,
        (SELECT count(*) FROM referrals x WHERE x.audit_id = s.audit_id AND x.unique_submission_id = s.unique_submission_id)
            AS referral_rows,
        (SELECT count(*) FROM care_contacts x WHERE x.audit_id = s.audit_id AND x.unique_submission_id = s.unique_submission_id)
            AS contact_rows
    FROM submission s
)
SELECT
    unique_submission_id,
    count(*) AS versions,
    count(*) FILTER (WHERE is_latest) AS current_versions,
    arg_max(audit_id, version) AS newest_audit_id,
    CASE
        WHEN current_versions = 0 THEN 'none_current'
        WHEN current_versions > 1 THEN 'several_current'
        WHEN max(audit_id) FILTER (WHERE is_latest) <> newest_audit_id THEN 'older_current'
        ELSE 'ok'
    END AS status,
    CAST(coalesce(sum(referral_rows) FILTER (WHERE is_latest), 0) AS BIGINT) AS current_referral_rows,
    CAST(coalesce(sum(contact_rows) FILTER (WHERE is_latest), 0) AS BIGINT) AS current_contact_rows,
    arg_max(referral_rows, version) AS newest_referral_rows,
    arg_max(contact_rows, version) AS newest_contact_rows
FROM sized
GROUP BY unique_submission_id
