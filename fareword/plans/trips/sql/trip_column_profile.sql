-- Gaps, signs, range, mean and spread per month and measure.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
cells AS (
    SELECT period, measure, value, true AS seen
    FROM trips UNPIVOT INCLUDE NULLS (value FOR measure IN (
        passenger_count, trip_distance, fare_amount, extra, tip_amount, total_amount))
),
wanted AS (
    SELECT period, unnest(['passenger_count', 'trip_distance', 'fare_amount', 'extra',
                           'tip_amount', 'total_amount']) AS measure
    FROM (VALUES ('2019'), ('2025')) periods(period)
)
SELECT period, measure, count(value) AS present, count(seen) - count(value) AS missing,
    count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < 0) AS negatives,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_dev
FROM wanted LEFT JOIN cells USING (period, measure)
GROUP BY ALL
