-- Different trip records per date and vendor.
SELECT tpep_pickup_datetime::DATE AS pickup_date, VendorID, count(*) AS trips
FROM (SELECT DISTINCT * FROM trips_2025)
GROUP BY ALL
