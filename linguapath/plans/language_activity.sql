SELECT
    month,
    preferred_lang,
    count(*) FILTER (WHERE referred = 1) AS count_referrals,
    count(*) FILTER (WHERE accessed = 1) AS count_accessed,
    count(*) FILTER (WHERE finished = 1) AS count_finished,
    count(*) FILTER (WHERE recovered = 1) AS count_recovery,
    count(*) FILTER (WHERE not_caseness = 1) AS count_not_caseness,
    CAST(row_number() OVER (PARTITION BY month ORDER BY count_referrals DESC, preferred_lang) AS INT) AS language_rank
FROM ($stage_pathway_activity)
WHERE preferred_lang IS NOT NULL
GROUP BY month, preferred_lang
