-- How well three composite keys identify a trip.
WITH plain AS (
    SELECT * EXCLUDE (record_id, source_month) FROM trips
), spelled AS (
    SELECT
        plain AS trip,
        [
            dispatching_base_num, pickup_datetime::VARCHAR,
            request_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            pulocationid::VARCHAR, dolocationid::VARCHAR
        ] AS parts,
        unnest([2, 4, 6]) AS n_parts
    FROM plain
), key_values AS (
    SELECT n_parts, parts[:n_parts] AS key_value, count(*) AS n, count(DISTINCT trip) AS n_versions
    FROM spelled
    GROUP BY ALL
), candidates (candidate, n_parts) AS (
    VALUES ('base_pickup', 2), ('base_times', 4), ('base_times_zones', 6)
)
SELECT
    candidate,
    count(n) AS n_keys,
    count(*) FILTER (n > 1) AS n_shared_keys,
    count(*) FILTER (n_versions > 1) AS n_conflicting_keys,
    coalesce(max(n), 0) AS max_rows,
    coalesce(sum(n) FILTER (list_count(key_value) < n_parts), 0)::BIGINT AS n_rows_with_null
FROM candidates LEFT JOIN key_values USING (n_parts)
GROUP BY candidate
