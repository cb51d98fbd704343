-- Pickups, dropoffs and means per borough. An empty name is null, as it is in CSV.
WITH lookup AS (SELECT LocationID, nullif(Borough, '') AS Borough FROM taxi_zones),
placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2019 t
    LEFT JOIN lookup a ON a.LocationID = t.PULocationID
    LEFT JOIN lookup b ON b.LocationID = t.DOLocationID
),
ends AS (
    SELECT *, unnest([pickup_borough, dropoff_borough]) AS borough, unnest([true, false]) AS starts
    FROM placed
)
SELECT borough, count(*) FILTER (starts) AS pickups, count(*) FILTER (NOT starts) AS dropoffs,
    avg(trip_distance) FILTER (starts AND trip_distance > 0) AS avg_distance,
    count(*) FILTER (starts AND trip_distance > 0) AS distance_trips,
    avg(total_amount) FILTER (starts AND total_amount > 0) AS avg_fare,
    count(*) FILTER (starts AND total_amount > 0) AS fare_trips
FROM ends
GROUP BY ALL
