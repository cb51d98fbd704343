-- The mean tip per plausible passenger count.
SELECT passenger_count, avg(tip_amount) AS avg_tip, count(*) AS trips
FROM trips_2019
WHERE tip_amount >= 0 AND passenger_count > 0 AND passenger_count <= 6
GROUP BY ALL
ORDER BY passenger_count
