-- Miles over hours of the plausible trips that start in each hour of the week.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week,
    hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
    sum(trip_distance) / sum(minutes / 60) AS miles_per_hour
FROM timed
WHERE minutes > 0 AND minutes <= 180 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
