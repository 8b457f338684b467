-- Every zone's daily pickups, with the trailing week and the same day a week before.
WITH calendar AS (
    SELECT
        location_id,
        unnest(generate_series(DATE '2024-10-01', DATE '2025-07-31', INTERVAL 1 DAY))::DATE
            AS pickup_date
    FROM zones
), echoes AS (
    SELECT pulocationid, pickup_datetime::DATE AS began, unnest(range(8))::INT AS age FROM trips
)
SELECT
    location_id,
    pickup_date,
    count(*) FILTER (age = 0) AS n_pickups,
    count(*) FILTER (age < 7) AS pickups_7d,
    count(*) FILTER (age = 7) AS pickups_week_before
FROM calendar LEFT JOIN echoes ON pulocationid = location_id AND began + age = pickup_date
GROUP BY ALL
