-- Tips against distance and against passengers.
SELECT nullif(corr(trip_distance, tip_amount), 'NaN') AS distance_tip_corr,
    nullif(corr(passenger_count, tip_amount), 'NaN') AS passenger_tip_corr
FROM trips_2019
WHERE tip_amount >= 0 AND trip_distance > 0
