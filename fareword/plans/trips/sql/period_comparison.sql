-- Unfiltered counts and means of both months.
SELECT '2019' AS period, count(*) AS trips, avg(trip_distance) AS avg_distance,
    avg(total_amount) AS avg_fare, avg(passenger_count) AS avg_passengers
FROM trips_2019
UNION ALL
SELECT '2025', count(*), avg(trip_distance), avg(total_amount), avg(passenger_count)
FROM trips_2025
