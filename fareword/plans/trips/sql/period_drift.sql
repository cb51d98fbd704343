-- Per measure, the largest gap between the two months' shares of values up to a point.
WITH trips AS (
    SELECT true AS early, * FROM trips_2019
    UNION ALL BY NAME
    SELECT false AS early, * FROM trips_2025
),
measures AS (
    SELECT unnest(['trip_distance', 'total_amount', 'passenger_count', 'minutes']) AS measure
),
observed AS (
    UNPIVOT (
        SELECT early, trip_distance, total_amount, passenger_count::DOUBLE AS passenger_count,
            date_diff('second', date_trunc('second', tpep_pickup_datetime),
                date_trunc('second', tpep_dropoff_datetime)) / 60 AS "minutes"
        FROM trips
    ) ON trip_distance, total_amount, passenger_count, "minutes" INTO NAME measure VALUE x
),
running AS (
    SELECT measure, x,
        sum(count_if(early)) OVER whole AS n_before,
        sum(count_if(NOT early)) OVER whole AS n_after,
        sum(count_if(early)) OVER so_far AS up_before,
        sum(count_if(NOT early)) OVER so_far AS up_after
    FROM observed
    GROUP BY measure, x
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY x)
),
widest AS (
    SELECT *, abs(up_before * n_after - up_after * n_before) AS gap,
        n_before > 0 AND n_after > 0 AS comparable
    FROM running
    QUALIFY row_number() OVER (PARTITION BY measure ORDER BY gap DESC, x) = 1
)
SELECT measure, coalesce(n_before, 0)::BIGINT AS n_before, coalesce(n_after, 0)::BIGINT AS n_after,
    if(comparable, gap / n_before / n_after, NULL) AS max_gap,
    if(comparable, x, NULL) AS gap_at,
    if(comparable, up_before / n_before, NULL) AS share_before,
    if(comparable, up_after / n_after, NULL) AS share_after
FROM measures LEFT JOIN widest USING (measure)
