-- The trips of both layouts under the current schema, older rows first.
WITH both_layouts AS (
    SELECT 1 AS layout, * FROM trips
    UNION ALL BY NAME
    SELECT 0 AS layout, * EXCLUDE (dispatch_note) FROM legacy_trips
)
SELECT
    row_number() OVER (PARTITION BY source_month ORDER BY layout, record_id) - 1 AS trip_id,
    '20260308' AS processed_date,
    * EXCLUDE (layout, record_id)
FROM both_layouts
