-- Whether each stored or listed run is in the ledger and joins one to one.
WITH stored AS (
    SELECT 'stored_dispatch' AS table_name, * FROM stored_dispatch
    UNION ALL BY NAME SELECT 'stored_time_location' AS table_name, * FROM stored_time_location
    UNION ALL BY NAME SELECT 'stored_fare' AS table_name, * FROM stored_fare
    UNION ALL BY NAME SELECT 'stored_flags' AS table_name, * FROM stored_flags
), ids AS (
    SELECT
        source_month,
        processed_date,
        trip_id,
        count(*) FILTER (table_name = 'stored_dispatch') AS a,
        count(*) FILTER (table_name = 'stored_time_location') AS b,
        count(*) FILTER (table_name = 'stored_fare') AS c,
        count(*) FILTER (table_name = 'stored_flags') AS d
    FROM stored
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT source_month, processed_date, true AS is_listed FROM loaded_months
)
SELECT
    source_month,
    processed_date,
    count(is_listed) > 0 AS in_ledger,
    coalesce(sum(a), 0)::BIGINT AS n_dispatch,
    coalesce(sum(b), 0)::BIGINT AS n_time_location,
    coalesce(sum(c), 0)::BIGINT AS n_fare,
    coalesce(sum(d), 0)::BIGINT AS n_flags,
    count(trip_id) AS n_ids,
    count(*) FILTER (least(a, b, c, d) = 0) AS n_incomplete,
    count(*) FILTER (greatest(a, b, c, d) > 1) AS n_repeated,
    coalesce(sum(a * b * c * d), 0)::BIGINT AS n_rejoined,
    n_ids > 0 AND n_incomplete = 0 AND n_repeated = 0 AS is_one_to_one
FROM ids FULL JOIN listed USING (source_month, processed_date)
GROUP BY source_month, processed_date
