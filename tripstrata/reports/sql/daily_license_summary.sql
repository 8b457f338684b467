-- Each company's daily totals over the unrepeated trips of the latest finished runs.
WITH latest AS (
    SELECT source_month, max(processed_date) AS processed_date FROM loaded_months GROUP BY ALL
), dispatch AS (
    SELECT * FROM stored_dispatch
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), time_location AS (
    SELECT * FROM stored_time_location
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), fare AS (
    SELECT * FROM stored_fare
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
)
SELECT
    pickup_datetime::DATE AS pickup_date,
    hvfhs_license_num,
    count(*) AS n_trips,
    round(coalesce(sum(trip_miles) FILTER (isfinite(trip_miles)), 0), 2)
        AS total_miles,
    round(coalesce(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)), 0), 2)
        AS total_fare,
    round(coalesce(sum(driver_pay) FILTER (isfinite(driver_pay)), 0), 2)
        AS total_driver_pay
FROM dispatch
JOIN time_location USING (trip_id, processed_date, source_month)
JOIN fare USING (trip_id, processed_date, source_month)
SEMI JOIN latest USING (source_month, processed_date)
GROUP BY ALL
