-- Each column's missing rate per month, against the month before.
WITH marks AS (
    SELECT
        source_month,
        COLUMNS(* EXCLUDE (record_id, source_month)) IS NULL OR (
            typeof(COLUMNS(* EXCLUDE (record_id, source_month))) = 'DOUBLE'
            AND COLUMNS(* EXCLUDE (record_id, source_month))::VARCHAR LIKE '%nan'
        )
    FROM trips
), rates AS (
    SELECT
        source_month,
        column_name,
        count(*) AS n_rows,
        count(*) FILTER (missing) AS null_count,
        null_count / n_rows AS null_rate
    FROM (UNPIVOT marks ON COLUMNS(* EXCLUDE (source_month)) INTO NAME column_name VALUE missing)
    GROUP BY source_month, column_name
)
SELECT
    *,
    lag(null_rate) OVER (PARTITION BY column_name ORDER BY source_month) AS previous_rate,
    coalesce(abs(null_rate - previous_rate) > 0.05, false) AS drifted
FROM rates
