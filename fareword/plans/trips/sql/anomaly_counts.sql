-- Trips with values that no ride can have.
SELECT
    count(*) FILTER (passenger_count = 0) AS zero_passengers,
    count(*) FILTER (trip_distance = 0) AS zero_distance,
    count(*) FILTER (fare_amount < 0) AS negative_fare
FROM trips_2019
