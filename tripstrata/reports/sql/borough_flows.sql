-- The monthly origin-destination matrix of the boroughs.
SELECT
    source_month,
    origin.borough AS pickup_borough,
    destination.borough AS dropoff_borough,
    count(*) AS n_trips,
    count(*) FILTER (cbd_congestion_fee > 0 AND isfinite(cbd_congestion_fee)) AS n_cbd_fee,
    median(trip_time) FILTER (trip_time > 0) AS median_trip_time
FROM trips
LEFT JOIN zones AS origin ON origin.location_id = pulocationid
LEFT JOIN zones AS destination ON destination.location_id = dolocationid
GROUP BY ALL
