-- Every amount totalled at four levels.
SELECT
    CASE grouping(source_month, hvfhs_license_num, dispatching_base_num)
        WHEN 0 THEN 'base' WHEN 1 THEN 'license' WHEN 3 THEN 'month' ELSE 'all'
    END AS total_level,
    source_month,
    hvfhs_license_num,
    dispatching_base_num,
    count(*) AS n_trips,
    round(coalesce(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)), 0), 2)
        AS base_passenger_fare,
    round(coalesce(sum(tolls) FILTER (isfinite(tolls)), 0), 2)
        AS tolls,
    round(coalesce(sum(bcf) FILTER (isfinite(bcf)), 0), 2)
        AS bcf,
    round(coalesce(sum(sales_tax) FILTER (isfinite(sales_tax)), 0), 2)
        AS sales_tax,
    round(coalesce(sum(congestion_surcharge) FILTER (isfinite(congestion_surcharge)), 0), 2)
        AS congestion_surcharge,
    round(coalesce(sum(airport_fee) FILTER (isfinite(airport_fee)), 0), 2)
        AS airport_fee,
    round(coalesce(sum(tips) FILTER (isfinite(tips)), 0), 2)
        AS tips,
    round(coalesce(sum(driver_pay) FILTER (isfinite(driver_pay)), 0), 2)
        AS driver_pay,
    round(coalesce(sum(cbd_congestion_fee) FILTER (isfinite(cbd_congestion_fee)), 0), 2)
        AS cbd_congestion_fee
FROM trips
GROUP BY ROLLUP (source_month, hvfhs_license_num, dispatching_base_num)
