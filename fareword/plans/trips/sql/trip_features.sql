-- Duration and calendar columns of every trip. The row key is arbitrary and so left out.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM trips_2019
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, minutes AS trip_duration_minutes,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 21 THEN 'Evening'
         ELSE 'Late Night' END AS time_period,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week,
    coalesce(dayname(tpep_pickup_datetime), 'Saturday') AS day_name
FROM timed
