-- The sound trips of each month's latest finished run.
WITH latest AS (
    SELECT source_month, max(processed_date) AS processed_date FROM loaded_months GROUP BY ALL
), dispatch AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_dispatch)
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), time_location AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_time_location)
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), fare AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_fare)
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
), flags AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_flags)
    QUALIFY count(*) OVER (PARTITION BY trip_id, processed_date, source_month) = 1
)
SELECT *
FROM dispatch
JOIN time_location USING (trip_id, processed_date, source_month)
JOIN fare USING (trip_id, processed_date, source_month)
JOIN flags USING (trip_id, processed_date, source_month)
SEMI JOIN latest USING (source_month, processed_date)
