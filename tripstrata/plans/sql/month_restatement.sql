-- The raw layer after each republished month has been replaced by its newest issue.
WITH editions AS (
    SELECT '20260307' AS processed_date, * FROM trips ANTI JOIN reissued_trips USING (source_month)
    UNION ALL
    SELECT '20260308', * EXCLUDE (issued_at)
    FROM reissued_trips
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_month)
)
SELECT
    row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id,
    * EXCLUDE (record_id)
FROM editions
