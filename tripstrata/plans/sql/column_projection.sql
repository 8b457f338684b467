-- The codes, times and measures of the newest month.
SELECT
    hvfhs_license_num, dispatching_base_num, originating_base_num,
    request_datetime, pickup_datetime, dropoff_datetime,
    trip_miles, trip_time, driver_pay
FROM month_trips
