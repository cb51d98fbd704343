-- Every trip's place in time order; nulls sort last.
SELECT
    row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
                                DOLocationID, total_amount) AS trip_no,
    tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
FROM trips_2019
