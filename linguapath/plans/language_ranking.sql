WITH ranked AS (
    SELECT
        month,
        l.name AS preferred_lang,
        count(DISTINCT pathway_id) AS count_referrals,
        CAST(row_number() OVER (PARTITION BY month ORDER BY count_referrals DESC, l.name) AS INT) AS language_rank
    FROM pathway_row r
    JOIN language l ON l.code = r.preferred AND l.name IS NOT NULL
    WHERE received_now
    GROUP BY month, l.name
)
SELECT
    r.*,
    r.count_referrals / sum(r.count_referrals) OVER (PARTITION BY r.month) AS share,
    sum(r.count_referrals) OVER (PARTITION BY r.month ORDER BY r.language_rank)
        / sum(r.count_referrals) OVER (PARTITION BY r.month) AS cumulative_share,
    earlier.language_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.preferred_lang = r.preferred_lang AND earlier.month = r.month - INTERVAL 1 MONTH
