-- How many trips of each file began in which month.
WITH dated AS (
    SELECT
        source_month,
        strftime(pickup_datetime, '%Y-%m') AS pickup_month,
        CASE WHEN regexp_full_match(source_month, '[0-9]{4}-[0-9]{2}') THEN
            date_diff('month', pickup_datetime::DATE, try_cast(source_month || '-01' AS DATE))::INT
        END AS months_late
    FROM trips
)
SELECT *, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM dated
GROUP BY source_month, pickup_month, months_late
