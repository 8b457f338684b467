-- The Kolmogorov-Smirnov distance of four measures between successive months.
WITH cells AS (
    SELECT source_month, column_name, CASE WHEN isfinite(raw_value) THEN raw_value END AS x
    FROM trips UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (trip_miles, trip_time, base_passenger_fare, driver_pay)
    )
), pairs AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM (SELECT DISTINCT source_month FROM trips)
    QUALIFY previous_month IS NOT NULL
), sides AS (
    SELECT pairs.*, column_name, x, cells.source_month = pairs.source_month AS is_current
    FROM pairs JOIN cells ON cells.source_month IN (pairs.source_month, pairs.previous_month)
), shares AS (
    SELECT
        source_month,
        previous_month,
        column_name,
        count(x) FILTER (is_current) OVER pair AS n_current,
        count(x) FILTER (NOT is_current) OVER pair AS n_previous,
        count(x) FILTER (is_current) OVER (pair ORDER BY x) / nullif(n_current, 0)
        - count(x) FILTER (NOT is_current) OVER (pair ORDER BY x) / nullif(n_previous, 0) AS gap
    FROM sides
    WINDOW pair AS (PARTITION BY source_month, column_name)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS ks_distance FROM shares GROUP BY ALL
