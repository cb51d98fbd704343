-- Totals per pair of known boroughs, from all trips at once.
WITH placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2025 t
    LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
    LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
)
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
    avg(trip_distance) FILTER (trip_distance > 0) AS avg_distance,
    avg(total_amount) FILTER (total_amount > 0) AS avg_fare
FROM placed
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY ALL
