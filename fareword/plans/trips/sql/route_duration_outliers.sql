-- Per route, the quartiles of its durations and the trips outside their fences.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) AS seconds
    FROM trips_2019
),
usable AS (SELECT PULocationID, DOLocationID, seconds FROM timed WHERE seconds > 0),
quartiles AS (
    SELECT PULocationID, DOLocationID, quantile_cont(seconds, 0.25) AS q1_seconds,
        quantile_cont(seconds, 0.75) AS q3_seconds
    FROM usable
    GROUP BY ALL
)
SELECT PULocationID, DOLocationID, count(*) AS trips, q1_seconds, q3_seconds,
    count(*) FILTER (seconds < q1_seconds - 1.5 * (q3_seconds - q1_seconds)) AS too_short,
    count(*) FILTER (seconds > q3_seconds + 1.5 * (q3_seconds - q1_seconds)) AS too_long
FROM usable JOIN quartiles USING (PULocationID, DOLocationID)
GROUP BY ALL
