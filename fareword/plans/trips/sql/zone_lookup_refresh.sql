-- The versions of every zone in the stored lookup (1) and the CSV text (2), with their pickups.
WITH split AS (
    SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
),
unquoted AS (
    SELECT [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields FROM split
),
listed AS (
    SELECT 1 AS edition, LocationID, Borough AS b, Zone AS z, service_zone AS s FROM taxi_zones
    UNION ALL
    SELECT 2, try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT),
        fields[2], fields[3], fields[4]
    FROM unquoted
),
editions AS (
    SELECT DISTINCT ON (edition, LocationID) edition, LocationID,
        nullif(b, '') AS Borough, nullif(z, '') AS Zone, nullif(s, '') AS service_zone
    FROM listed
    WHERE LocationID IS NOT NULL
    ORDER BY Borough NULLS LAST, Zone NULLS LAST, service_zone NULLS LAST
),
totals AS (
    SELECT 1 AS edition, PULocationID AS LocationID, count(*) AS n FROM trips_2019 GROUP BY ALL
    UNION ALL
    SELECT 2, PULocationID, count(*) FROM trips_2025 GROUP BY ALL
)
SELECT LocationID, min(edition) AS valid_from, if(max(edition) = 1, 2, NULL) AS valid_to,
    Borough, Zone, service_zone,
    CASE WHEN count(*) OVER (PARTITION BY LocationID) = 2 THEN 'changed'
        WHEN count(*) = 2 THEN 'unchanged'
        WHEN min(edition) = 1 THEN 'removed' ELSE 'added' END AS change,
    coalesce(sum(n), 0)::BIGINT AS pickups
FROM editions LEFT JOIN totals USING (edition, LocationID)
GROUP BY LocationID, Borough, Zone, service_zone
