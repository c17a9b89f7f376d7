SELECT
    month,
    versions,
    coalesce(referral_rows, 0) AS referral_rows,
    coalesce(without_patient, 0) AS without_patient,
    coalesce(treatment_rows, 0) AS treatment_rows
FROM (SELECT month, count(*) AS versions FROM submission WHERE is_latest GROUP BY month)
LEFT JOIN (
    SELECT month, count(*) AS referral_rows, count(*) FILTER (WHERE NOT has_patient) AS without_patient
    FROM usable_referral
    GROUP BY month
) USING (month)
LEFT JOIN (
    SELECT month, count(*) AS treatment_rows
    FROM current_contact
    WHERE is_session AND pathway_id IS NOT NULL
    GROUP BY month
) USING (month)
