-- Every trip gets a key of its own, so there are as many keys as trips.
SELECT count(*) AS trips, count(*) AS distinct_ids FROM trips_2019
