SELECT * REPLACE (
    CASE WHEN referred >= 5 THEN (referred + 2) // 5 * 5 END AS referred,
    CASE WHEN accessed >= 5 THEN (accessed + 2) // 5 * 5 END AS accessed
)
FROM ($quarterly_activity)
