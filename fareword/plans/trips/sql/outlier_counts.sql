-- Trips beyond each outlier limit.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT
    count(*) FILTER (trip_distance > 100) AS long_distance,
    count(*) FILTER (minutes > 180) AS long_duration,
    count(*) FILTER (total_amount > 500) AS high_total,
    count(*) FILTER (passenger_count > 6) AS many_passengers
FROM timed
