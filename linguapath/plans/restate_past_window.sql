SELECT
    month,
    preferred AS language_code,
    count(DISTINCT pathway_id) AS referred,
    CASE WHEN restated THEN 'restated' ELSE 'first' END AS edition
FROM (
    SELECT *, date_diff('month', month, (SELECT last_month FROM span)) BETWEEN 3 AND 5 AS restated FROM referral
)
WHERE is_usable AND received_now AND pathway_id IS NOT NULL AND preferred IS NOT NULL
    AND CASE WHEN restated THEN is_latest ELSE version = 1 END
GROUP BY month, preferred, restated
