-- Trips whose fare is more than four times above or below their route's lower median.
SELECT
    record_id,
    pulocationid,
    dolocationid,
    base_passenger_fare,
    count(*) OVER route AS route_trips,
    quantile_disc(base_passenger_fare, 0.5) OVER route AS route_median,
    CASE
        WHEN base_passenger_fare > route_median * 4 THEN 'high'
        WHEN base_passenger_fare < route_median / 4 THEN 'low'
    END AS direction
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND base_passenger_fare > 0 AND isfinite(base_passenger_fare)
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY direction IS NOT NULL
