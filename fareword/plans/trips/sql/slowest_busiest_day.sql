-- The dates with the fewest and the most trips.
WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM trips_2019 GROUP BY ALL
)
(SELECT 'slowest' AS kind, * FROM days ORDER BY trips, pickup_date NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'busiest', * FROM days ORDER BY trips DESC, pickup_date NULLS LAST LIMIT 1)
