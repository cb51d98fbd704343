-- Trips per hour of the day.
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips
FROM trips_2019
GROUP BY ALL
ORDER BY pickup_hour NULLS FIRST
