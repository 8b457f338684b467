-- Every exact value of the code and flag columns, with its count, share and rank.
SELECT
    column_name,
    code_value,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM trips) AS share,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM trips UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (
    hvfhs_license_num, dispatching_base_num, originating_base_num,
    shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
))
GROUP BY column_name, code_value
