-- Exact percentiles of the wait, by pickup zone and hour of the request.
WITH waits AS (
    SELECT
        pulocationid,
        hour(request_datetime)::INT AS request_hour,
        date_sub('second', request_datetime, pickup_datetime) AS wait
    FROM trips
    WHERE wait >= 0
), ranked AS (
    SELECT *, count(*) OVER cell AS n_trips, count(*) OVER (cell ORDER BY wait) AS n_at_most
    FROM waits
    WINDOW cell AS (PARTITION BY pulocationid, request_hour)
)
SELECT
    pulocationid,
    request_hour,
    n_trips,
    min(wait) FILTER (100 * n_at_most >= 50 * n_trips) AS p50_seconds,
    min(wait) FILTER (100 * n_at_most >= 90 * n_trips) AS p90_seconds,
    min(wait) FILTER (100 * n_at_most >= 99 * n_trips) AS p99_seconds
FROM ranked
GROUP BY pulocationid, request_hour, n_trips
