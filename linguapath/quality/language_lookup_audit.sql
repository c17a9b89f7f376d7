WITH judged AS (
    SELECT DISTINCT
        code,
        CASE
            WHEN EXISTS (SELECT * FROM language x WHERE x.code = l.code AND x.name IS DISTINCT FROM l.name)
                THEN 'several_names'
            WHEN name IS NULL THEN 'no_name'
            WHEN EXISTS (SELECT * FROM language x WHERE x.name = l.name AND x.code <> l.code) THEN 'shared_name'
        END AS problem
    FROM language l
)
SELECT
    code AS language_code,
    problem,
    (SELECT count(*) FROM patient WHERE preferred = code) AS patient_rows,
    (SELECT count(*) FROM contact WHERE treatment = code) AS contact_rows
FROM judged
WHERE problem IS NOT NULL
