WITH entries AS (
    SELECT provider_id, month, 'preferred' AS field, coalesce(preferred, '') AS entry
    FROM (SELECT DISTINCT provider_id, month, record_number, preferred FROM referral WHERE is_latest AND has_patient)
    UNION ALL
    SELECT provider_id, month, 'treatment', coalesce(treatment, '') FROM current_contact
)
SELECT
    provider_id,
    month,
    field,
    count(*) FILTER (WHERE entry = '') AS missing,
    count(*) FILTER (WHERE entry <> '' AND code IS NOT NULL) AS listed,
    count(*) - missing - listed AS unlisted,
    listed / count(*) AS listed_share
FROM entries
LEFT JOIN (SELECT DISTINCT code FROM language) ON code = entry
GROUP BY provider_id, month, field
