-- Broken rules per month and vendor.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips
)
SELECT period, VendorID, count(*) AS trips,
    count(*) FILTER (passenger_count = 0) AS zero_passengers,
    count(*) FILTER (trip_distance = 0) AS zero_distance,
    count(*) FILTER (fare_amount < 0) AS negative_fare,
    count(*) FILTER (trip_distance > 100) AS long_distance,
    count(*) FILTER (minutes > 180) AS long_duration,
    count(*) FILTER (total_amount > 500) AS high_total,
    count(*) FILTER (passenger_count > 6) AS many_passengers,
    count(*) FILTER (passenger_count = 0 OR trip_distance = 0 OR fare_amount < 0
        OR trip_distance > 100 OR minutes > 180 OR total_amount > 500 OR passenger_count > 6)
        AS flagged
FROM timed
GROUP BY ALL
