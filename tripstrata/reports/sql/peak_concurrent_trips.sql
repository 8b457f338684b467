-- Each company's daily peak of rides under way.
WITH events AS (
    SELECT
        hvfhs_license_num,
        unnest([pickup_datetime, dropoff_datetime]) AS moment,
        unnest([1, -1]) AS change
    FROM trips
    WHERE dropoff_datetime > pickup_datetime
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY hvfhs_license_num ORDER BY moment) AS under_way
    FROM events
)
SELECT
    hvfhs_license_num,
    moment::DATE AS pickup_date,
    count(*) AS n_pickups,
    max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM balances
WHERE change = 1
GROUP BY ALL
