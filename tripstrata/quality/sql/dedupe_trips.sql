-- The first delivery of each set of equal trips.
WITH copies AS (
    SELECT
        min({'source_month': source_month, 'record_id': record_id}) AS earliest,
        * EXCLUDE (record_id, source_month),
        count(*) AS n_copies
    FROM trips
    GROUP BY ALL
)
SELECT earliest.record_id, earliest.source_month, * EXCLUDE (earliest) FROM copies
