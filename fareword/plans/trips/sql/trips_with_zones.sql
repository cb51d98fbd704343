-- Every trip with the names of both ends.
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, total_amount,
    a.Borough AS pickup_borough, a.Zone AS pickup_zone,
    b.Borough AS dropoff_borough, b.Zone AS dropoff_zone
FROM trips_2019
LEFT JOIN taxi_zones a ON a.LocationID = PULocationID
LEFT JOIN taxi_zones b ON b.LocationID = DOLocationID
