-- Each company's least-squares pay formula, by regressing out the miles first.
WITH usable AS (
    SELECT hvfhs_license_num, trip_miles AS miles, trip_time / 60 AS mins, driver_pay AS pay
    FROM trips
    WHERE hvfhs_license_num IS NOT NULL
        AND trip_miles > 0 AND trip_miles <= 200 AND isfinite(trip_miles)
        AND trip_time BETWEEN 60 AND 14400
        AND driver_pay > 0 AND driver_pay <= 1000 AND isfinite(driver_pay)
), beyond_miles AS (
    SELECT
        *,
        mins - regr_intercept(mins, miles) OVER company
            - regr_slope(mins, miles) OVER company * miles AS extra_mins
    FROM usable
    WINDOW company AS (PARTITION BY hvfhs_license_num)
    QUALIFY count(DISTINCT miles) OVER company > 1 AND count(DISTINCT mins) OVER company > 1
), minute_rates AS (
    SELECT hvfhs_license_num, regr_slope(pay, extra_mins) AS per_minute
    FROM beyond_miles
    GROUP BY ALL
    HAVING var_pop(extra_mins) > 1e-12 * var_pop(mins)
), formulas AS (
    SELECT
        hvfhs_license_num,
        regr_intercept(pay - per_minute * mins, miles) AS intercept,
        regr_slope(pay - per_minute * mins, miles) AS per_mile,
        per_minute
    FROM usable JOIN minute_rates USING (hvfhs_license_num)
    GROUP BY hvfhs_license_num, per_minute
)
SELECT
    hvfhs_license_num,
    count(*) AS n_trips,
    intercept,
    per_mile,
    per_minute,
    sqrt(avg(pow(pay - intercept - per_mile * miles - per_minute * mins, 2))) AS rmse
FROM usable LEFT JOIN formulas USING (hvfhs_license_num)
GROUP BY hvfhs_license_num, intercept, per_mile, per_minute
HAVING count(*) >= 50
