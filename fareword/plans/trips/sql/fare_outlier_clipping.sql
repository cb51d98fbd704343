-- Per pickup zone, what is left after repeated clipping at three standard deviations.
WITH RECURSIVE passes AS (
    SELECT PULocationID, count(*) AS total, 0 AS pass, list(total_amount) AS fares
    FROM trips_2019
    WHERE total_amount > 0 AND PULocationID IS NOT NULL
    GROUP BY PULocationID
    UNION ALL
    SELECT PULocationID, total, pass + 1, near
    FROM (
        SELECT *, [fare FOR fare IN fares IF abs(fare - centre) <= reach] AS near
        FROM (SELECT *, list_avg(fares) AS centre, 3 * list_stddev_pop(fares) + 1e-6 AS reach
              FROM passes)
    )
    WHERE len(near) < len(fares)
)
SELECT DISTINCT ON (PULocationID) PULocationID, len(fares) AS kept, total - len(fares) AS dropped,
    pass AS rounds, list_avg(fares) AS avg_fare, list_max(fares) AS max_fare
FROM passes
ORDER BY pass DESC
