-- Trips per part of the day.
SELECT
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 21 THEN 'Evening'
         ELSE 'Late Night' END AS time_period,
    count(*) AS trips
FROM trips_2019
GROUP BY ALL
ORDER BY trips DESC, time_period
