-- How many amounts were filled, emptied or changed between successive runs of a month.
WITH pairs AS (
    SELECT
        *,
        lag(processed_date) OVER (PARTITION BY source_month ORDER BY processed_date) AS earlier
    FROM (SELECT DISTINCT source_month, processed_date FROM stored_fare)
    QUALIFY earlier IS NOT NULL
), amounts AS (
    SELECT column_name FROM (DESCRIBE stored_fare) WHERE column_type = 'DOUBLE'
), wanted AS (
    SELECT *, unnest((SELECT list(column_name) FROM amounts)) AS column_name FROM pairs
), single AS (
    SELECT * FROM stored_fare
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), cells AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(x) THEN x END AS x)
    FROM single UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
        airport_fee, tips, driver_pay, cbd_congestion_fee
    ))
), changes AS (
    SELECT later.*, sooner.processed_date AS earlier, sooner.x AS old_x
    FROM cells AS later JOIN cells AS sooner USING (source_month, trip_id, column_name)
)
SELECT
    source_month,
    processed_date,
    earlier AS previous_date,
    column_name,
    count(trip_id) AS n_compared,
    count(*) FILTER (old_x IS NULL AND x IS NOT NULL) AS n_filled,
    count(*) FILTER (old_x IS NOT NULL AND x IS NULL) AS n_emptied,
    count(*) FILTER (old_x <> x) AS n_changed
FROM wanted LEFT JOIN changes USING (source_month, processed_date, earlier, column_name)
GROUP BY ALL
