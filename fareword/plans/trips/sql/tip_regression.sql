-- Least squares of the tip (y) on miles (a) and passengers (b), per month.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
rides AS (
    SELECT period, tip_amount AS y, trip_distance AS a, passenger_count AS b
    FROM trips
    WHERE y >= 0 AND a > 0 AND a <= 100 AND b > 0 AND b <= 6
),
fits AS (
    SELECT period, count(y) AS trips,
        CASE WHEN corr(a, b) ** 2 < 1 - 1e-12 THEN 1 - corr(a, b) ** 2 END AS independence,
        (regr_slope(y, a) - regr_slope(y, b) * regr_slope(b, a)) / independence AS per_mile,
        (regr_slope(y, b) - regr_slope(y, a) * regr_slope(a, b)) / independence AS per_passenger,
        avg(y) - per_mile * avg(a) - per_passenger * avg(b) AS intercept
    FROM (VALUES ('2019'), ('2025')) periods(period) LEFT JOIN rides USING (period)
    GROUP BY period
)
SELECT period, trips, intercept, per_mile, per_passenger,
    1 - avg((y - intercept - per_mile * a - per_passenger * b) ** 2) / nullif(var_pop(y), 0) AS r2
FROM fits LEFT JOIN rides USING (period)
GROUP BY ALL
