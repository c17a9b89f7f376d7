WITH as_now AS ($pathway_figures),
as_first_sent AS (
    WITH usable_referral AS (SELECT * FROM referral WHERE version = 1 AND is_usable),
    current_contact AS (SELECT * FROM contact WHERE version = 1)
    SELECT * FROM ($pathway_figures)
)
SELECT
    coalesce(f.pathway_id, n.pathway_id) AS pathway_id,
    coalesce(f.cohort, n.cohort) AS cohort,
    coalesce(f.figure, n.figure) AS figure,
    f.value AS first_value,
    n.value AS current_value
FROM as_first_sent f
FULL JOIN as_now n ON n.pathway_id = f.pathway_id AND n.figure = f.figure AND n.cohort IS NOT DISTINCT FROM f.cohort
WHERE f.value IS DISTINCT FROM n.value
