-- The mean passenger count, zeros included.
SELECT avg(passenger_count) AS avg_passengers FROM trips_2019
