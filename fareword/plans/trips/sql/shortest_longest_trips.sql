-- The shortest and the longest trip by distance and by time.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
),
measured AS (
    SELECT *, unnest(['distance', 'duration']) AS measure, unnest([trip_distance, minutes]) AS value
    FROM timed
),
entered AS (
    SELECT *, unnest(['shortest', 'longest']) AS kind, unnest([value, -value]) AS standing
    FROM measured
    WHERE value > 0
)
SELECT DISTINCT ON (measure, kind) measure, kind, value, tpep_pickup_datetime, tpep_dropoff_datetime
FROM entered
ORDER BY standing, tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST
