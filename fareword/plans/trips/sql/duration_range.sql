-- The range of positive durations.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT min(minutes) AS min_minutes, max(minutes) AS max_minutes FROM timed WHERE minutes > 0
