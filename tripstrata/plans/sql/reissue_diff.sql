-- The trip keys whose rows differ between a month's first and newest edition.
WITH old_rows AS (
    SELECT * EXCLUDE (record_id) FROM trips SEMI JOIN reissued_trips USING (source_month)
), new_rows AS (
    SELECT * EXCLUDE (record_id, issued_at)
    FROM reissued_trips
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_month)
), sides AS (
    SELECT 'old' AS side, * FROM old_rows
    UNION ALL SELECT 'new', * FROM new_rows
    UNION ALL SELECT 'unpaired', * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT 'unpaired', * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
), counted AS (
    SELECT
        source_month, dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime,
        count(*) FILTER (side = 'old') AS n_old,
        count(*) FILTER (side = 'new') AS n_new
    FROM sides
    GROUP BY ALL
    HAVING bool_or(side = 'unpaired')
)
SELECT
    * EXCLUDE (n_old, n_new),
    CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    n_old,
    n_new
FROM counted
