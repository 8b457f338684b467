-- How often shared rides and wheelchair vehicles are asked for and given.
WITH requests AS (
    SELECT
        source_month,
        hvfhs_license_num,
        unnest(['shared', 'wav']) AS service,
        (trim(unnest([shared_request_flag, wav_request_flag]), ' ') IN ('Y', 'y')) IS TRUE AS asked,
        (trim(unnest([shared_match_flag, wav_match_flag]), ' ') IN ('Y', 'y')) IS TRUE AS given,
        date_sub('second', request_datetime, pickup_datetime) AS wait
    FROM trips
)
SELECT
    source_month,
    hvfhs_license_num,
    service,
    count(*) FILTER (asked) AS n_requested,
    count(*) FILTER (asked AND given) AS n_fulfilled,
    count(*) FILTER (given AND NOT asked) AS n_unrequested,
    n_fulfilled / nullif(n_requested, 0) AS fulfilment_rate,
    median(wait) FILTER (asked AND given AND wait >= 0) AS median_wait_seconds
FROM requests
GROUP BY source_month, hvfhs_license_num, service
