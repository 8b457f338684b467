-- The durations of the first ten trips, with the shape of the whole file.
SELECT
    row_number() OVER () - 1 AS trip_id,
    hvfhs_license_num, dispatching_base_num, originating_base_num,
    request_datetime, pickup_datetime, dropoff_datetime,
    date_sub('second', request_datetime, pickup_datetime) AS time_to_pickup,
    date_sub('second', pickup_datetime, dropoff_datetime) AS time_to_arrival,
    trip_miles, trip_time, driver_pay,
    (SELECT count(*) FROM month_trips) AS total_rows,
    (SELECT count(*)::INT FROM (DESCRIBE month_trips)) AS total_columns
FROM month_trips
ORDER BY trip_id
LIMIT 10
