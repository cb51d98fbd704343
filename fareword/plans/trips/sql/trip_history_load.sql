-- Trips, passengers and fees per file and pickup month.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
)
SELECT period, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
    sum(passenger_count) AS passengers, sum(airport_fee) AS airport_fees,
    sum(cbd_congestion_fee) AS cbd_fees
FROM trips
GROUP BY ALL
