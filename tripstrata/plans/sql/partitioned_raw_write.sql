-- The fares of all months under one date, and of half a year under the next.
WITH calendar AS (
    SELECT strftime(first_day, '%Y-%m') AS source_month
    FROM generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS days (first_day)
), fares AS (
    SELECT
        row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id,
        source_month,
        base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
        airport_fee, tips, driver_pay, cbd_congestion_fee
    FROM trips
)
SELECT trip_id, '20260307' AS processed_date, * EXCLUDE (trip_id) FROM fares
UNION ALL
SELECT trip_id, '20260308', * EXCLUDE (trip_id) FROM fares SEMI JOIN calendar USING (source_month)
