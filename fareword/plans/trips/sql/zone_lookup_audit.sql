-- Every zone id with its lookup rows, its trips and what is wrong with it.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
mentions AS (
    SELECT LocationID AS location_id, 'lookup' AS place, Borough
    FROM taxi_zones
    WHERE LocationID IS NOT NULL
    UNION ALL SELECT PULocationID, 'pickup', NULL FROM trips
    UNION ALL SELECT DOLocationID, 'dropoff', NULL FROM trips
)
SELECT location_id,
    count(*) FILTER (place = 'lookup') AS lookup_rows,
    count(*) FILTER (place = 'pickup') AS pickups,
    count(*) FILTER (place = 'dropoff') AS dropoffs,
    CASE WHEN lookup_rows = 0 THEN 'unmatched'
         WHEN lookup_rows > 1 THEN 'repeated'
         WHEN max(Borough) IS NULL THEN 'no_borough'
         WHEN pickups + dropoffs = 0 THEN 'unused'
         ELSE 'ok' END AS status
FROM mentions
GROUP BY location_id
