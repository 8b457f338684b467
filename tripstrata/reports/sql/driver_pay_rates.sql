-- Pay per mile, hour and dollar of fare, by month and company.
SELECT
    source_month,
    hvfhs_license_num,
    count(*) AS n_trips,
    sum(driver_pay) / sum(trip_miles) AS pay_per_mile,
    sum(driver_pay) / sum(trip_time) * 3600 AS pay_per_hour,
    sum(driver_pay) / sum(base_passenger_fare) AS pay_share,
    count(*) FILTER (driver_pay > base_passenger_fare) AS n_pay_above_fare
FROM trips
WHERE trip_time > 0
    AND trip_miles > 0 AND isfinite(trip_miles)
    AND base_passenger_fare > 0 AND isfinite(base_passenger_fare)
    AND driver_pay > 0 AND isfinite(driver_pay)
GROUP BY ALL
