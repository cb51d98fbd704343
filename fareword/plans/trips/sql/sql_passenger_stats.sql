-- The mean and range of the passenger counts of occupied trips.
WITH occupied AS (SELECT passenger_count AS party FROM trips_2019 WHERE party > 0)
SELECT avg(party) AS avg_passengers, min(party) AS min_passengers, max(party) AS max_passengers
FROM occupied
