-- Whether each month is loaded, absent, cut short or ready.
WITH calendar AS (
    SELECT strftime(first_day, '%Y-%m') AS source_month
    FROM generate_series(DATE '2024-09-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS days (first_day)
), wanted AS (
    SELECT source_month, 'fhvhv_tripdata_' || source_month || '.parquet' AS file_name FROM calendar
)
SELECT
    source_month,
    file_name,
    CASE
        WHEN source_month IN (SELECT source_month FROM loaded_months) THEN 'skipped'
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN size_bytes < expected_bytes THEN 'failed'
        ELSE 'ready'
    END AS status,
    (SELECT count(*) FROM trips WHERE trips.source_month = wanted.source_month) AS n_rows
FROM wanted LEFT JOIN staging_files USING (file_name)
