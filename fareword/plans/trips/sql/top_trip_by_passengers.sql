-- The trip with the most passengers. The row key is arbitrary and so left out.
SELECT passenger_count, tpep_pickup_datetime
FROM trips_2019
ORDER BY passenger_count DESC NULLS LAST, tpep_pickup_datetime NULLS LAST
LIMIT 1
