-- Trips per day of the week.
SELECT coalesce(dayname(tpep_pickup_datetime), 'Saturday') AS day_name,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS day_of_week, count(*) AS trips
FROM trips_2019
GROUP BY ALL
ORDER BY day_of_week NULLS FIRST
