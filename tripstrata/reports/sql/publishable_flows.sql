WITH zone_hour AS (
    SELECT date_trunc('hour', pickup_datetime) AS period_start, pulocationid, dolocationid,
           origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
           count(*) AS n_trips
    FROM trips
    LEFT JOIN zones origin ON origin.location_id = pulocationid
    LEFT JOIN zones destination ON destination.location_id = dolocationid
    GROUP BY ALL
), zone_day AS (
    SELECT period_start::DATE::TIMESTAMP AS day, pulocationid, dolocationid,
           pickup_borough, dropoff_borough, sum(n_trips)::BIGINT AS n_trips
    FROM zone_hour WHERE n_trips < 5 GROUP BY ALL
), borough_day AS (
    SELECT day, pickup_borough, dropoff_borough, sum(n_trips)::BIGINT AS n_trips
    FROM zone_day WHERE n_trips < 5 GROUP BY ALL
), borough_month AS (
    SELECT date_trunc('month', day)::TIMESTAMP AS month, pickup_borough, dropoff_borough,
           sum(n_trips)::BIGINT AS n_trips
    FROM borough_day WHERE n_trips < 5 GROUP BY ALL
)
SELECT 'zone_hour' AS level, * FROM zone_hour WHERE n_trips >= 5
UNION ALL
SELECT 'zone_day', * FROM zone_day WHERE n_trips >= 5
UNION ALL
SELECT 'borough_day', day, NULL, NULL, * EXCLUDE (day) FROM borough_day WHERE n_trips >= 5
UNION ALL
SELECT 'borough_month', month, NULL, NULL, * EXCLUDE (month) FROM borough_month WHERE n_trips >= 5
UNION ALL
SELECT 'rest', NULL, NULL, NULL, NULL, NULL, sum(n_trips)::BIGINT
FROM borough_month WHERE n_trips < 5 HAVING count(*) > 0
