-- The range, centre and spread of each numeric column's finite values.
WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(raw_value) THEN raw_value END AS x
    FROM trips UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
        airport_fee, tips, driver_pay, cbd_congestion_fee
    ))
)
SELECT
    column_name,
    count(x) AS n_values,
    count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x < 0) AS n_negative,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    median(x) AS median_value,
    stddev_samp(x) AS stddev_value
FROM (DESCRIBE trips) LEFT JOIN cells USING (column_name)
WHERE column_type = 'DOUBLE' OR column_name = 'trip_time'
GROUP BY ALL
