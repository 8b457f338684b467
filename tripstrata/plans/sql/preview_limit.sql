-- The first ten rows of the newest month.
SELECT row_number() OVER () - 1 AS trip_id, * FROM month_trips ORDER BY trip_id LIMIT 10
