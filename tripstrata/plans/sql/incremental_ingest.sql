-- The keyed trips of those months of a range that the ledger lacks.
WITH calendar AS (
    SELECT strftime(first_day, '%Y-%m') AS source_month
    FROM generate_series(DATE '2024-11-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS days (first_day)
)
SELECT
    row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id,
    '20260308' AS processed_date,
    * EXCLUDE (record_id)
FROM trips
SEMI JOIN calendar USING (source_month)
ANTI JOIN loaded_months USING (source_month)
