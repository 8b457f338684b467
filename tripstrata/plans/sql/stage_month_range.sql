-- The report of staging eight months when two of them are there already.
WITH calendar AS (
    SELECT strftime(first_day, '%Y-%m') AS source_month
    FROM generate_series(DATE '2024-11-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS days (first_day)
)
SELECT
    source_month,
    'fhvhv_tripdata_' || source_month || '.parquet' AS file_name,
    CASE
        WHEN count(record_id) = 0 THEN 'missing'
        WHEN source_month IN ('2025-01', '2025-02') THEN 'skipped'
        ELSE 'saved'
    END AS status,
    count(record_id) AS n_rows
FROM calendar LEFT JOIN trips USING (source_month)
GROUP BY source_month
