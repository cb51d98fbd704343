-- Refunds against the charges with the same vendor, times, zones and amount.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    abs(fare_amount) AS fare,
    count(*) FILTER (fare_amount < 0) AS refunds,
    count(*) FILTER (fare_amount > 0) AS charges,
    greatest(refunds - charges, 0) AS unexplained
FROM trips_2025
GROUP BY 1, 2, 3, 4, 5, 6
HAVING refunds > 0
