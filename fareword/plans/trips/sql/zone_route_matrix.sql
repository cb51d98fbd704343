-- Volume, share and means per pair of zones.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT PULocationID, DOLocationID, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS origin_share,
    avg(trip_distance) FILTER (trip_distance > 0) AS avg_distance,
    avg(minutes) FILTER (minutes > 0) AS avg_minutes,
    avg(total_amount) FILTER (total_amount > 0) AS avg_fare
FROM timed
GROUP BY PULocationID, DOLocationID
