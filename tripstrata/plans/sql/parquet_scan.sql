-- The newest monthly file as published.
SELECT * FROM month_trips
