-- The mean and number of positive distances per pickup borough.
WITH placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2019 t
    LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
    LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
)
SELECT pickup_borough, avg(trip_distance) AS avg_distance, count(*) AS trips
FROM placed
WHERE trip_distance > 0
GROUP BY ALL
ORDER BY avg_distance DESC, pickup_borough NULLS FIRST
