-- The zone ids that trips use and the zone table lacks.
WITH ends AS (
    SELECT pulocationid AS location_id, true AS is_pickup, source_month FROM trips
    UNION ALL
    SELECT dolocationid, false, source_month FROM trips
)
SELECT
    location_id,
    count(*) FILTER (is_pickup) AS n_pickups,
    count(*) FILTER (NOT is_pickup) AS n_dropoffs,
    min(source_month) AS first_month,
    max(source_month) AS last_month
FROM ends ANTI JOIN zones USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY ALL
