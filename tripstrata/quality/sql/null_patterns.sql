-- The sets of columns that go missing together, per company.
WITH marks AS (
    SELECT
        record_id,
        hvfhs_license_num AS company,
        COLUMNS(* EXCLUDE (record_id, source_month)) IS NULL OR (
            typeof(COLUMNS(* EXCLUDE (record_id, source_month))) = 'DOUBLE'
            AND COLUMNS(* EXCLUDE (record_id, source_month))::VARCHAR LIKE '%nan'
        )
    FROM trips
), cells AS (
    UNPIVOT marks ON COLUMNS(* EXCLUDE (record_id, company)) INTO NAME column_name VALUE missing
), places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE trips)
), patterns AS (
    SELECT
        company,
        coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (missing), '') AS pattern,
        (count(*) FILTER (missing))::INT AS n_missing
    FROM cells JOIN places USING (column_name)
    GROUP BY record_id, company
)
SELECT
    company AS hvfhs_license_num,
    pattern AS missing_columns,
    n_missing,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM patterns
GROUP BY company, pattern, n_missing
