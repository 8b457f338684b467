-- One context of the newest month, keyed by position and dated.
SELECT
    row_number() OVER () - 1 AS trip_id,
    '20260308' AS processed_date,
    hvfhs_license_num, dispatching_base_num, originating_base_num
FROM month_trips
