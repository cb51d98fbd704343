-- Trips and mean fare by borough and part of the day, at all four levels.
WITH placed AS (
    SELECT t.*, z.Borough AS pickup_borough
    FROM trips_2019 t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
),
labelled AS (
    SELECT *,
        CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
             WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
             WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 21 THEN 'Evening'
             ELSE 'Late Night' END AS time_period
    FROM placed
)
SELECT
    CASE grouping(pickup_borough, time_period)
        WHEN 0 THEN 'both' WHEN 1 THEN 'borough' WHEN 2 THEN 'time_period' ELSE 'total'
    END AS level,
    pickup_borough, time_period, count(*) AS trips,
    avg(total_amount) FILTER (total_amount > 0) AS avg_fare
FROM labelled
GROUP BY CUBE (pickup_borough, time_period)
HAVING trips > 0
