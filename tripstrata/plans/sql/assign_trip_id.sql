-- Each trip's position in its month and among all months.
SELECT
    record_id,
    source_month,
    row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id,
    row_number() OVER (ORDER BY source_month, record_id) - 1 AS global_trip_id
FROM trips
