-- The trip with the highest extra charge. The row key is arbitrary and so left out.
SELECT extra, total_amount, tpep_pickup_datetime
FROM trips_2019
ORDER BY extra DESC NULLS LAST, tpep_pickup_datetime NULLS LAST, total_amount NULLS LAST
LIMIT 1
