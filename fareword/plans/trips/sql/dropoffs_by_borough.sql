-- Trips per dropoff borough.
WITH placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2019 t
    LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
    LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
)
SELECT dropoff_borough, count(*) AS trips
FROM placed
GROUP BY ALL
ORDER BY trips DESC, dropoff_borough NULLS FIRST
