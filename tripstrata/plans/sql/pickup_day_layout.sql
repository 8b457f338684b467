-- What each pickup day holds.
SELECT
    pickup_datetime::DATE AS pickup_date,
    count(*) AS n_rows,
    count(DISTINCT source_month) AS n_source_months,
    max(source_month) AS last_source_month
FROM trips
GROUP BY ALL
