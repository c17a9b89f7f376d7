WITH marks AS (
    SELECT DISTINCT * EXCLUDE (period_start)
    FROM ($activity_marks)
    WHERE preferred_lang IS NOT NULL AND period_start IN (FROM report_window)
)
SELECT
    month,
    preferred_lang,
    CAST(sum(referred) AS BIGINT) AS count_referrals,
    CAST(sum(accessed) AS BIGINT) AS count_accessed,
    CAST(sum(finished) AS BIGINT) AS count_finished,
    CAST(sum(recovered) AS BIGINT) AS count_recovery,
    CAST(sum(not_caseness) AS BIGINT) AS count_not_caseness
FROM marks
GROUP BY month, preferred_lang
QUALIFY row_number() OVER (PARTITION BY month ORDER BY count_referrals DESC, preferred_lang) <= 20
