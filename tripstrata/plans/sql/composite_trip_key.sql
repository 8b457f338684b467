-- Each trip's composite key and the rows that share it.
SELECT
    record_id,
    concat_ws(
        '|',
        coalesce(epoch_us(request_datetime)::VARCHAR, '~'),
        coalesce(epoch_us(pickup_datetime)::VARCHAR, '~'),
        coalesce(epoch_us(dropoff_datetime)::VARCHAR, '~'),
        coalesce('=' || dispatching_base_num, '~')
    ) AS trip_key,
    count(*) OVER same_key AS n_sharing,
    min(record_id) OVER same_key AS first_record_id
FROM trips
WINDOW same_key AS (
    PARTITION BY dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime
)
