-- Trips and passengers under way at each whole minute, by listing every trip's minutes.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
),
instants AS (
    SELECT *, unnest(range(date_trunc('minute', tpep_pickup_datetime), tpep_dropoff_datetime,
                           INTERVAL 1 MINUTE)) AS instant
    FROM timed
    WHERE minutes > 0 AND minutes <= 180
)
SELECT instant, count(*) AS trips, sum(coalesce(passenger_count, 0)) AS passengers
FROM instants
WHERE instant >= tpep_pickup_datetime
GROUP BY ALL
