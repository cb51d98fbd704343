-- Exact percentiles of positive totals per pickup borough.
WITH placed AS (
    SELECT t.*, z.Borough AS pickup_borough
    FROM trips_2019 t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
)
SELECT pickup_borough, count(*) AS trips,
    quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
    quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.99) AS p99
FROM placed
WHERE total_amount > 0
GROUP BY ALL
