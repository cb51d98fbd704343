-- Trips per weekday of each January, over how often that weekday comes.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
),
calendar AS (
    SELECT period, make_date(period::INT, 1, unnest(range(1, 32))) AS day
    FROM (VALUES ('2019'), ('2025')) periods(period)
),
daily AS (
    SELECT period, tpep_pickup_datetime::DATE AS day, count(*) AS n FROM trips GROUP BY ALL
)
SELECT period, (dayofweek(day) + 1)::INT AS day_of_week, dayname(day) AS day_name,
    count(*)::INT AS days, sum(coalesce(n, 0))::BIGINT AS trips, avg(coalesce(n, 0)) AS avg_trips
FROM calendar LEFT JOIN daily USING (period, day)
GROUP BY ALL
