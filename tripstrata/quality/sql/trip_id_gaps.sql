-- The stretches of ids that each stored table lacks in each run.
WITH stored AS (
    SELECT 'stored_dispatch' AS table_name, * FROM stored_dispatch
    UNION ALL BY NAME SELECT 'stored_time_location' AS table_name, * FROM stored_time_location
    UNION ALL BY NAME SELECT 'stored_fare' AS table_name, * FROM stored_fare
    UNION ALL BY NAME SELECT 'stored_flags' AS table_name, * FROM stored_flags
), present AS (
    SELECT table_name, source_month, processed_date, trip_id FROM stored WHERE trip_id >= 0
), runs AS (
    SELECT source_month, processed_date, max(trip_id) + 1 AS end_id FROM present GROUP BY ALL
), posts AS (
    SELECT * FROM present
    UNION
    SELECT unnest(['stored_dispatch', 'stored_time_location', 'stored_fare', 'stored_flags']), *
    FROM runs
)
SELECT
    table_name,
    source_month,
    processed_date,
    lag(trip_id, 1, -1) OVER in_order + 1 AS first_id,
    trip_id - 1 AS last_id,
    last_id - first_id + 1 AS n_missing
FROM posts
WINDOW in_order AS (PARTITION BY table_name, source_month, processed_date ORDER BY trip_id)
QUALIFY n_missing > 0
