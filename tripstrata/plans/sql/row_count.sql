-- The shape of the newest month.
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE month_trips)) AS n_columns
FROM month_trips
