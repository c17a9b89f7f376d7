WITH placed AS (
    SELECT
        r.*,
        unnest(['National', 'Region', 'Provider']) AS level,
        unnest(['All', coalesce(region_name, 'Unknown'), provider_id]) AS area
    FROM pathway_row r
    LEFT JOIN providers USING (provider_id)
)
SELECT
    month,
    level,
    area,
    counted_as AS cohort,
    count(DISTINCT pathway_id) FILTER (WHERE received_now) AS referred,
    count(DISTINCT pathway_id) FILTER (WHERE treated_now) AS accessed,
    count(DISTINCT pathway_id) FILTER (WHERE finished_now) AS finished,
    count(DISTINCT pathway_id) FILTER (WHERE finished_now AND is_recovered) AS recovered
FROM (SELECT *, unnest([coalesce(cohort, 'Unknown'), 'All']) AS counted_as FROM placed)
GROUP BY month, level, area, counted_as
