-- Tips in six bands of distance.
WITH bands(band, low, high) AS (
    VALUES ('0-1', 0, 1), ('1-2', 1, 2), ('2-5', 2, 5), ('5-10', 5, 10), ('10-20', 10, 20),
        ('20+', 20, 'Infinity'::DOUBLE)
),
rides AS (SELECT * FROM trips_2019 WHERE tip_amount >= 0 AND trip_distance > 0)
SELECT band, count(tip_amount) AS trips, avg(tip_amount) AS avg_tip,
    avg((tip_amount > 0)::INT) AS tipped_share
FROM bands LEFT JOIN rides ON trip_distance >= low AND trip_distance < high
GROUP BY ALL
