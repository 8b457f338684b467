-- Every trip's wait and ride in whole seconds.
SELECT
    record_id, hvfhs_license_num, dispatching_base_num, originating_base_num,
    request_datetime, pickup_datetime, dropoff_datetime,
    date_sub('second', request_datetime, pickup_datetime) AS time_to_pickup,
    date_sub('second', pickup_datetime, dropoff_datetime) AS time_to_arrival,
    trip_miles, trip_time, driver_pay
FROM trips
