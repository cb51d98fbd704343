-- Trips per combination of broken rules.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT
    concat_ws(',',
        CASE WHEN passenger_count = 0 THEN 'zero_passengers' END,
        CASE WHEN trip_distance = 0 THEN 'zero_distance' END,
        CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
        CASE WHEN trip_distance > 100 THEN 'long_distance' END,
        CASE WHEN minutes > 180 THEN 'long_duration' END,
        CASE WHEN total_amount > 500 THEN 'high_total' END,
        CASE WHEN passenger_count > 6 THEN 'many_passengers' END) AS reasons,
    if(reasons = '', 'clean', 'quarantine') AS destination,
    count(*) AS trips
FROM timed
GROUP BY reasons
