-- The range of positive distances.
SELECT min(trip_distance) AS min_distance, max(trip_distance) AS max_distance
FROM trips_2019
WHERE trip_distance > 0
