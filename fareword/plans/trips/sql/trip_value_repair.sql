-- Every trip of 2025, with unusable distances and passenger counts replaced by lower medians.
WITH trips AS (
    SELECT tpep_pickup_datetime, PULocationID, DOLocationID,
        if(trip_distance > 0 AND trip_distance <= 100, trip_distance, NULL) AS miles,
        if(passenger_count > 0 AND passenger_count <= 6, passenger_count, NULL) AS riders
    FROM trips_2025
),
routes AS (
    SELECT PULocationID, DOLocationID,
        quantile_disc(miles, 0.5) AS route_miles, quantile_disc(riders, 0.5) AS route_riders
    FROM trips
    GROUP BY ALL
),
choices AS (
    SELECT *, (SELECT quantile_disc(miles, 0.5) FROM trips) AS month_miles,
        (SELECT quantile_disc(riders, 0.5) FROM trips) AS month_riders
    FROM trips LEFT JOIN routes USING (PULocationID, DOLocationID)
)
SELECT tpep_pickup_datetime, PULocationID, DOLocationID,
    coalesce(miles, route_miles, month_miles) AS trip_distance,
    CASE WHEN miles IS NOT NULL THEN 'own' WHEN route_miles IS NOT NULL THEN 'route'
        WHEN month_miles IS NOT NULL THEN 'month' ELSE 'none' END AS distance_source,
    coalesce(riders, route_riders, month_riders) AS passenger_count,
    CASE WHEN riders IS NOT NULL THEN 'own' WHEN route_riders IS NOT NULL THEN 'route'
        WHEN month_riders IS NOT NULL THEN 'month' ELSE 'none' END AS passenger_source
FROM choices
