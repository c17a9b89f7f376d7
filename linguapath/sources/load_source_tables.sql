WITH cleaned AS (
    SELECT 'submissions' AS table_name, 'is_latest' AS column_name, CAST(is_latest = 1 AS VARCHAR) AS value
    FROM submissions
    UNION ALL
    SELECT 'language_codes', 'language_code', lower(rtrim(language_code, ' ')) FROM language_codes
    UNION ALL
    SELECT 'patients', 'language_code_preferred', preferred FROM patient
    UNION ALL
    SELECT 'referrals', 'end_code', upper(rtrim(end_code, ' ')) FROM referrals
    UNION ALL
    SELECT 'referrals', name, CAST(lower(rtrim(flag, ' ')) = 'true' AS VARCHAR)
    FROM referrals UNPIVOT INCLUDE NULLS (
        flag FOR name IN (
            use_pathway_flag, completed_treatment_flag, recovery_flag, reliable_improvement_flag, not_caseness_flag
        )
    )
    UNION ALL
    SELECT 'care_contacts', 'language_code_treat', lower(rtrim(language_code_treat, ' ')) FROM care_contacts
    UNION ALL
    SELECT 'care_contacts', name, upper(rtrim(code, ' '))
    FROM care_contacts UNPIVOT INCLUDE NULLS (code FOR name IN (attend_or_dna_code, app_type, interpreter_present_ind))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN column_name = 'is_latest' OR ends_with(column_name, '_flag')
        THEN count(*) FILTER (WHERE value = 'true')
    END AS true_count
FROM cleaned
GROUP BY table_name, column_name
