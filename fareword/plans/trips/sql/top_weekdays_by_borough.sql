-- The three busiest weekdays of four pickup boroughs.
WITH placed AS (
    SELECT t.*, a.Borough AS pickup_borough, b.Borough AS dropoff_borough
    FROM trips_2019 t
    LEFT JOIN taxi_zones a ON a.LocationID = t.PULocationID
    LEFT JOIN taxi_zones b ON b.LocationID = t.DOLocationID
),
days AS (
    SELECT pickup_borough, coalesce(dayname(tpep_pickup_datetime), 'Saturday') AS day_name,
        count(*) AS trips
    FROM placed
    WHERE pickup_borough IN ('Manhattan', 'Queens', 'Brooklyn', 'Bronx')
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC, day_name))::INT AS day_rank
FROM days
QUALIFY day_rank <= 3
