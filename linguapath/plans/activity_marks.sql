SELECT
    r.period_start,
    r.month,
    r.pathway_id,
    l.name AS preferred_lang,
    CAST(received_now AS INT) AS referred,
    CAST(treated_now AS INT) AS accessed,
    CAST(finished_now AS INT) AS finished,
    CAST(finished_now AND is_recovered AS INT) AS recovered,
    CAST(finished_now AND is_not_case AS INT) AS not_caseness
FROM usable_referral r
LEFT JOIN language l ON l.code = r.preferred
WHERE has_patient
