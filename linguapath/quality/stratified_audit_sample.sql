WITH strata AS (
    SELECT DISTINCT preferred AS language_code, pathway_id
    FROM completed_course
    WHERE preferred IN (SELECT code FROM language)
)
SELECT
    language_code,
    pathway_id,
    CAST(row_number() OVER (PARTITION BY language_code ORDER BY sha256('audit:' || pathway_id)) AS INT) AS draw,
    count(*) OVER (PARTITION BY language_code) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM strata
QUALIFY draw <= 25
