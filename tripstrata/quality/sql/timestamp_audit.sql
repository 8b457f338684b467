-- Timestamps that are out of order or disagree with the reported ride time.
WITH rides AS (
    SELECT *, abs(date_sub('second', pickup_datetime, dropoff_datetime) - trip_time) AS mismatch
    FROM trips
)
SELECT
    source_month,
    hvfhs_license_num,
    count(*) AS n_rows,
    count(*) FILTER (pickup_datetime < request_datetime) AS n_pickup_before_request,
    count(*) FILTER (pickup_datetime < on_scene_datetime) AS n_pickup_before_on_scene,
    count(*) FILTER (dropoff_datetime < pickup_datetime) AS n_dropoff_before_pickup,
    count(mismatch) AS n_comparable,
    count(*) FILTER (mismatch > 60) AS n_time_mismatch,
    max(mismatch) AS max_mismatch_seconds
FROM rides
GROUP BY ALL
