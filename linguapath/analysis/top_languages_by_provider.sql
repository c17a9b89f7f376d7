WITH counts AS (
    SELECT provider_id, preferred AS language_code, count(DISTINCT pathway_id) AS referred
    FROM pathway_row
    WHERE received_now AND preferred IN (SELECT code FROM language WHERE code <> 'en')
    GROUP BY ALL
)
SELECT
    provider_id,
    CAST(row_number() OVER (PARTITION BY provider_id ORDER BY referred DESC, language_code) AS INT) AS language_rank,
    language_code,
    referred,
    referred / sum(referred) OVER (PARTITION BY provider_id) AS share,
    share / (sum(referred) OVER (PARTITION BY language_code) / sum(referred) OVER ()) AS concentration
FROM counts
QUALIFY language_rank <= 5
