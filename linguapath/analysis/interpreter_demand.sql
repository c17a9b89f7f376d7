WITH needs AS (
    SELECT
        contact_id,
        contact_date,
        coalesce(region_name, 'Unknown') AS region_name,
        preferred,
        interpreter,
        coalesce(max(duration_minutes) FILTER (WHERE duration_minutes BETWEEN 1 AND 480), 0) AS minutes
    FROM current_contact
    LEFT JOIN providers USING (provider_id)
    WHERE is_attended AND needs_interpreter
    GROUP BY ALL
)
SELECT
    CAST(date_trunc('month', contact_date) AS DATE) AS month,
    region_name,
    preferred AS language_code,
    count(*) FILTER (WHERE interpreter = '1') AS professional,
    count(*) FILTER (WHERE interpreter IN ('2', '3')) AS informal,
    count(*) FILTER (WHERE interpreter = '5') AS unmet,
    CAST(coalesce(sum(minutes) FILTER (WHERE interpreter = '1'), 0) AS BIGINT) AS professional_minutes
FROM needs
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
