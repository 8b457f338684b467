-- How the standard context map and a draft edit of it treat each column.
WITH standard AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (record_id, source_month) FROM trips)
), entries AS (
    SELECT 'current' AS check_name, column_name FROM standard
    UNION ALL SELECT 'legacy', column_name FROM standard
    UNION ALL SELECT 'edited', column_name FROM standard WHERE column_name <> 'tolls'
    UNION ALL SELECT 'edited', unnest(['tips', 'surge_fee'])
), listed AS (
    SELECT check_name, column_name, count(*)::INT AS n FROM entries GROUP BY ALL
), found AS (
    SELECT unnest(['current', 'edited']) AS check_name, column_name FROM (DESCRIBE month_trips)
    UNION ALL SELECT 'legacy', column_name FROM (DESCRIBE legacy_trips)
)
SELECT
    check_name,
    column_name,
    coalesce(n, 0) AS n_listed,
    CASE
        WHEN found.column_name IS NULL THEN 'missing'
        WHEN n > 1 THEN 'duplicate'
        WHEN n IS NULL THEN 'unassigned'
        ELSE 'ok'
    END AS status
FROM listed FULL JOIN found USING (check_name, column_name)
WHERE column_name NOT IN ('record_id', 'source_month')
