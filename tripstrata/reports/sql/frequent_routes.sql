-- The routes with at least 0.15 percent of all trips.
WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n_trips
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    pulocationid, dolocationid, n_trips AS approx_trips, (sum(n_trips) OVER ())::BIGINT AS n_total
FROM routes
QUALIFY n_trips >= n_total * 0.0015::DOUBLE
