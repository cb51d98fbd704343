-- Pickups per borough on every day of January 2019.
WITH placed AS (
    SELECT t.*, z.Borough AS pickup_borough
    FROM trips_2019 t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
),
daily AS (
    SELECT pickup_borough AS borough, tpep_pickup_datetime::DATE AS day, count(*) AS n
    FROM placed
    WHERE date_trunc('month', tpep_pickup_datetime) = DATE '2019-01-01'
    GROUP BY ALL
),
calendar AS (
    SELECT borough AS pickup_borough, make_date(2019, 1, unnest(range(1, 32))) AS pickup_date
    FROM (SELECT DISTINCT borough FROM daily)
)
SELECT pickup_borough, pickup_date, coalesce(n, 0) AS trips,
    trips - lag(trips) OVER series AS day_change,
    avg(trips) OVER (series ROWS 6 PRECEDING) AS avg_7_days
FROM calendar LEFT JOIN daily ON borough IS NOT DISTINCT FROM pickup_borough AND day = pickup_date
WINDOW series AS (PARTITION BY pickup_borough ORDER BY pickup_date)
