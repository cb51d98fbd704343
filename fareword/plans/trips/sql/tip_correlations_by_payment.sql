-- Mean tip and tip correlations per month and payment type.
WITH trips AS (
    SELECT '2019' AS period, * FROM trips_2019
    UNION ALL BY NAME
    SELECT '2025' AS period, * FROM trips_2025
)
SELECT period, payment_type, count(*) AS trips, avg(tip_amount) AS avg_tip,
    nullif(corr(trip_distance, tip_amount), 'NaN') AS distance_tip_corr,
    nullif(corr(passenger_count, tip_amount), 'NaN') AS passenger_tip_corr
FROM trips
WHERE tip_amount >= 0 AND trip_distance > 0
GROUP BY ALL
