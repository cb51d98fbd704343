-- Dropoffs minus pickups per zone and hour of the day.
WITH ends AS (
    SELECT PULocationID AS location_id, hour(tpep_pickup_datetime)::INT AS hour, -1 AS cabs
    FROM trips_2019
    UNION ALL
    SELECT DOLocationID, hour(tpep_dropoff_datetime)::INT, 1 FROM trips_2019
)
SELECT location_id, hour, count(*) FILTER (cabs < 0) AS pickups,
    count(*) FILTER (cabs > 0) AS dropoffs, sum(cabs)::BIGINT AS surplus
FROM ends
WHERE location_id IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
