-- Where each trip goes, and for which faults.
WITH judged AS (
    SELECT
        source_month,
        row_number() OVER (PARTITION BY source_month ORDER BY record_id) - 1 AS trip_id,
        concat_ws(
            ',',
            CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time' END,
            CASE WHEN dropoff_datetime < pickup_datetime THEN 'time_order' END,
            CASE WHEN (
                pulocationid IN (SELECT location_id FROM zones)
                AND dolocationid IN (SELECT location_id FROM zones)
            ) IS NOT TRUE THEN 'unknown_zone' END,
            CASE WHEN (
                isfinite(trip_miles) AND trip_miles >= 0 AND trip_time >= 0
            ) IS NOT TRUE THEN 'bad_measure' END
        ) AS faults
    FROM trips
)
SELECT
    source_month,
    trip_id,
    if(faults = '', 'raw', 'quarantine') AS destination,
    nullif(faults, '') AS reasons
FROM judged
