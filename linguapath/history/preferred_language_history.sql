WITH monthly AS (
    SELECT person_id, month, arg_max(preferred, record_number) AS language_code
    FROM usable_referral
    WHERE person_id IS NOT NULL AND preferred IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY person_id ORDER BY month)
            - row_number() OVER (PARTITION BY person_id, language_code ORDER BY month) AS island
    FROM monthly
)
SELECT
    person_id,
    min(month) AS valid_from,
    lead(min(month)) OVER (PARTITION BY person_id ORDER BY min(month)) AS valid_to,
    language_code,
    count(*) AS months_seen
FROM islands
GROUP BY person_id, language_code, island
