-- Weekdays by trips; those without a pickup time form a second Saturday.
SELECT coalesce(dayname(tpep_pickup_datetime), 'Saturday') AS day_name, count(*) AS trips
FROM trips_2019
GROUP BY day_name, dayofweek(tpep_pickup_datetime)
ORDER BY trips DESC, dayofweek(tpep_pickup_datetime) NULLS FIRST
