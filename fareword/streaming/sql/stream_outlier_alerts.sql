-- One alert per trip and outlier limit that it passes.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2025
),
checks AS (
    SELECT *,
        unnest(['long_distance', 'long_duration', 'high_total', 'many_passengers']) AS rule,
        unnest([trip_distance, minutes, total_amount, passenger_count]) AS observed,
        unnest([100, 180, 500, 6]) AS allowed
    FROM timed
)
SELECT rule, observed, tpep_pickup_datetime, VendorID, PULocationID
FROM checks
WHERE observed > allowed
