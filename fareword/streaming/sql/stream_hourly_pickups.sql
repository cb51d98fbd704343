-- Pickups per clock hour and zone, from all trips at once.
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID, count(*) AS trips,
    avg(total_amount) FILTER (total_amount > 0) AS avg_fare
FROM trips_2019
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
