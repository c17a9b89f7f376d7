SELECT 'top_languages' AS report, month, preferred_lang AS label, measure, CAST(value AS DOUBLE) AS value
FROM ($report_top_languages) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (count_referrals, count_accessed, count_finished, count_recovery, count_not_caseness)
)
UNION ALL
SELECT 'avg_waits', month, '', measure, value
FROM ($report_avg_waits) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (
        avg_wait_to_first_not_eng, avg_wait_to_second_not_eng, avg_wait_to_first_eng, avg_wait_to_second_eng
    )
)
UNION ALL
SELECT 'interpreter_present', month, variable, 'count', count
FROM ($report_interpreter_present)
UNION ALL
SELECT
    'discharge_codes', month, concat(variable, '|', end_code),
    'number_finishing_a_course_of_treatment', number_finishing_a_course_of_treatment
FROM ($report_discharge_codes)
UNION ALL
SELECT 'outcomes', month, language_treated, measure, value
FROM ($report_outcomes) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (
        count_recovery, count_improvement, count_reliable_recovery,
        percentage_recovery, percentage_improvement, percentage_reliable_recovery
    )
)
