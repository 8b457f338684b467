-- Each trip key's winning row after the republished trips are merged in.
WITH versions AS (
    SELECT source_month AS staged_month, * FROM trips
    UNION ALL BY NAME
    SELECT * FROM reissued_trips
)
SELECT
    source_month,
    issued_at,
    CASE
        WHEN issued_at IS NULL THEN 'kept'
        WHEN count(staged_month) OVER same_key = 0 THEN 'inserted'
        ELSE 'updated'
    END AS action,
    * EXCLUDE (staged_month, record_id, source_month, issued_at)
FROM versions
WINDOW same_key AS (
    PARTITION BY dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime
)
QUALIFY row_number() OVER (
    same_key ORDER BY issued_at DESC NULLS LAST, staged_month DESC, record_id DESC
) = 1
