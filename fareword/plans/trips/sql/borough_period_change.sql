-- Trips and mean fare per pickup borough in both months.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
placed AS (
    SELECT t.*, z.Borough AS pickup_borough
    FROM trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
)
SELECT pickup_borough,
    count(*) FILTER (period = '2019') AS trips_before,
    count(*) FILTER (period = '2025') AS trips_after,
    avg(total_amount) FILTER (period = '2019' AND total_amount > 0) AS avg_fare_before,
    avg(total_amount) FILTER (period = '2025' AND total_amount > 0) AS avg_fare_after,
    trips_after / nullif(trips_before, 0) AS trips_ratio,
    avg_fare_after / avg_fare_before AS fare_ratio
FROM placed
GROUP BY pickup_borough
