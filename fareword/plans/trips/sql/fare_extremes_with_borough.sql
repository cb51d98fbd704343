-- The lowest and the highest fare with the boroughs of its trip.
WITH placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2019 t
    LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
    LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
),
entered AS (
    SELECT *, unnest(['lowest', 'highest']) AS kind, unnest([fare_amount, -fare_amount]) AS standing
    FROM placed
    WHERE fare_amount IS NOT NULL
)
SELECT DISTINCT ON (kind) kind, fare_amount, tpep_pickup_datetime, pickup_borough, dropoff_borough
FROM entered
ORDER BY standing, tpep_pickup_datetime NULLS LAST, pickup_borough NULLS LAST,
    dropoff_borough NULLS LAST
