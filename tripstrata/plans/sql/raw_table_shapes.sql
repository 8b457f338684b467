-- The shape of each raw table built from the newest month.
SELECT raw_table, (SELECT count(*) FROM month_trips) AS n_rows, n_columns
FROM (
    VALUES
        ('raw_dispatch_base', 5),
        ('raw_trip_time_location', 10),
        ('raw_fare_payment', 11),
        ('raw_request_flags', 7)
) AS shapes (raw_table, n_columns)
