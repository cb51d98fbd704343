-- The three busiest pickup zones of every hour of the week.
WITH counts AS (
    SELECT (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week,
        hour(tpep_pickup_datetime)::INT AS pickup_hour, PULocationID, count(*) AS trips
    FROM trips_2019
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
    GROUP BY ALL
)
SELECT day_of_week, pickup_hour,
    (row_number() OVER (slot ORDER BY trips DESC, PULocationID))::INT AS zone_rank,
    PULocationID, trips, trips / sum(trips) OVER slot AS slot_share
FROM counts
WINDOW slot AS (PARTITION BY day_of_week, pickup_hour)
QUALIFY zone_rank <= 3
