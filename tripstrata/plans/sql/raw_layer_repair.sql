-- Each run's trips after lost and repeated ids have been taken from the month's file.
WITH runs AS (
    SELECT source_month, processed_date FROM stored_dispatch
    UNION SELECT source_month, processed_date FROM stored_time_location
    UNION SELECT source_month, processed_date FROM stored_fare
    UNION SELECT source_month, processed_date FROM stored_flags
), file AS (
    SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id
    FROM restaged_trips
), dispatch AS (
    SELECT trip_id, processed_date, source_month, count(*) AS n, any_value(t) AS held
    FROM stored_dispatch AS t GROUP BY ALL
), times AS (
    SELECT trip_id, processed_date, source_month, count(*) AS n, any_value(t) AS held
    FROM stored_time_location AS t GROUP BY ALL
), fare AS (
    SELECT trip_id, processed_date, source_month, count(*) AS n, any_value(t) AS held
    FROM stored_fare AS t GROUP BY ALL
), flags AS (
    SELECT trip_id, processed_date, source_month, count(*) AS n, any_value(t) AS held
    FROM stored_flags AS t GROUP BY ALL
)
SELECT
    trip_id,
    processed_date,
    source_month,
    if(dispatch.n = 1, dispatch.held.hvfhs_license_num, file.hvfhs_license_num) AS hvfhs_license_num,
    if(dispatch.n = 1, dispatch.held.dispatching_base_num, file.dispatching_base_num) AS dispatching_base_num,
    if(dispatch.n = 1, dispatch.held.originating_base_num, file.originating_base_num) AS originating_base_num,
    if(times.n = 1, times.held.request_datetime, file.request_datetime) AS request_datetime,
    if(times.n = 1, times.held.on_scene_datetime, file.on_scene_datetime) AS on_scene_datetime,
    if(times.n = 1, times.held.pickup_datetime, file.pickup_datetime) AS pickup_datetime,
    if(times.n = 1, times.held.dropoff_datetime, file.dropoff_datetime) AS dropoff_datetime,
    if(times.n = 1, times.held.pulocationid, file.pulocationid) AS pulocationid,
    if(times.n = 1, times.held.dolocationid, file.dolocationid) AS dolocationid,
    if(times.n = 1, times.held.trip_miles, file.trip_miles) AS trip_miles,
    if(times.n = 1, times.held.trip_time, file.trip_time) AS trip_time,
    if(fare.n = 1, fare.held.base_passenger_fare, file.base_passenger_fare) AS base_passenger_fare,
    if(fare.n = 1, fare.held.tolls, file.tolls) AS tolls,
    if(fare.n = 1, fare.held.bcf, file.bcf) AS bcf,
    if(fare.n = 1, fare.held.sales_tax, file.sales_tax) AS sales_tax,
    if(fare.n = 1, fare.held.congestion_surcharge, file.congestion_surcharge) AS congestion_surcharge,
    if(fare.n = 1, fare.held.airport_fee, file.airport_fee) AS airport_fee,
    if(fare.n = 1, fare.held.tips, file.tips) AS tips,
    if(fare.n = 1, fare.held.driver_pay, file.driver_pay) AS driver_pay,
    if(fare.n = 1, fare.held.cbd_congestion_fee, file.cbd_congestion_fee) AS cbd_congestion_fee,
    if(flags.n = 1, flags.held.shared_request_flag, file.shared_request_flag) AS shared_request_flag,
    if(flags.n = 1, flags.held.shared_match_flag, file.shared_match_flag) AS shared_match_flag,
    if(flags.n = 1, flags.held.access_a_ride_flag, file.access_a_ride_flag) AS access_a_ride_flag,
    if(flags.n = 1, flags.held.wav_request_flag, file.wav_request_flag) AS wav_request_flag,
    if(flags.n = 1, flags.held.wav_match_flag, file.wav_match_flag) AS wav_match_flag,
    (4 - list_count([dispatch.n, times.n, fare.n, flags.n]))::INT AS n_refilled,
    len([k FOR k IN [dispatch.n, times.n, fare.n, flags.n] IF k > 1])::INT AS n_replaced
FROM file
JOIN runs USING (source_month)
LEFT JOIN dispatch USING (trip_id, processed_date, source_month)
LEFT JOIN times USING (trip_id, processed_date, source_month)
LEFT JOIN fare USING (trip_id, processed_date, source_month)
LEFT JOIN flags USING (trip_id, processed_date, source_month)
