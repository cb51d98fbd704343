-- The number of trip records.
SELECT count(*) AS trips FROM trips_2019
