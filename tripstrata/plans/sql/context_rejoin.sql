-- The stored raw tables joined back as they are.
SELECT *
FROM stored_dispatch
JOIN stored_time_location USING (trip_id, processed_date, source_month)
JOIN stored_fare USING (trip_id, processed_date, source_month)
JOIN stored_flags USING (trip_id, processed_date, source_month)
