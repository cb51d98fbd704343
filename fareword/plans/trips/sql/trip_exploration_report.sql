-- The one-row summary of a month.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT count(*) AS trips, avg(passenger_count) AS avg_passengers,
    min(trip_distance) FILTER (trip_distance > 0) AS min_distance,
    max(trip_distance) FILTER (trip_distance > 0) AS max_distance,
    min(minutes) FILTER (minutes > 0) AS min_minutes,
    max(minutes) FILTER (minutes > 0) AS max_minutes,
    nullif(corr(trip_distance, tip_amount) FILTER (tip_amount >= 0 AND trip_distance > 0), 'NaN')
        AS distance_tip_corr,
    nullif(corr(passenger_count, tip_amount) FILTER (tip_amount >= 0 AND trip_distance > 0), 'NaN')
        AS passenger_tip_corr,
    count(*) FILTER (passenger_count = 0) AS zero_passengers,
    count(*) FILTER (trip_distance = 0) AS zero_distance,
    count(*) FILTER (fare_amount < 0) AS negative_fare,
    count(*) FILTER (trip_distance > 100) AS long_distance,
    count(*) FILTER (minutes > 180) AS long_duration,
    count(*) FILTER (total_amount > 500) AS high_total,
    count(*) FILTER (passenger_count > 6) AS many_passengers
FROM timed
