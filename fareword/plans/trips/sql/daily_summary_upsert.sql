-- The daily summary per pickup zone, made from all trips at once.
SELECT tpep_pickup_datetime::DATE AS pickup_date, PULocationID, count(*) AS trips,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS late_trips,
    avg(trip_distance) FILTER (trip_distance > 0) AS avg_distance,
    avg(total_amount) FILTER (total_amount > 0) AS avg_fare
FROM trips_2019
GROUP BY ALL
