-- The five most frequent destinations of every pickup zone.
WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n_trips
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    pulocationid,
    (row_number() OVER (origin ORDER BY n_trips DESC, dolocationid))::INT AS route_rank,
    dolocationid,
    (SELECT zone_name FROM zones WHERE location_id = pulocationid) AS pickup_zone,
    (SELECT zone_name FROM zones WHERE location_id = dolocationid) AS dropoff_zone,
    n_trips,
    n_trips / sum(n_trips) OVER origin AS share
FROM routes
WINDOW origin AS (PARTITION BY pulocationid)
QUALIFY route_rank <= 5
