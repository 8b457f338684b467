-- Each column's type and missing values in the newest month.
WITH counts AS (
    SELECT count(CASE
        WHEN COLUMNS(*) IS NULL THEN 1
        WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN 1
    END)
    FROM month_trips
)
SELECT
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS dtype,
    null_count,
    round_even(null_count / (SELECT nullif(count(*), 0) FROM month_trips) * 100 * 100, 0) / 100
        AS null_pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
JOIN (DESCRIBE month_trips) USING (column_name)
