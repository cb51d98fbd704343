-- Per month and charge, the billed trips that paid it and its mean over all billed trips.
WITH charges AS (
    SELECT table_name[-4:] AS period, lower(column_name) AS charge
    FROM information_schema.columns
    WHERE table_name IN ('trips_2019', 'trips_2025')
        AND regexp_matches(column_name, '(amount|extra|tax|surcharge|fee)$')
),
billed AS (
    SELECT row_number() OVER () AS trip, period, COLUMNS('(amount|extra|tax|surcharge|fee)$')
    FROM (SELECT '2019' AS period, * FROM trips_2019
          UNION ALL BY NAME
          SELECT '2025' AS period, * FROM trips_2025)
    WHERE total_amount IS NOT NULL
),
amounts AS (
    SELECT period, charge,
        CASE charge WHEN 'total_amount' THEN 2 * paid - sum(paid) OVER (PARTITION BY trip)
             ELSE coalesce(paid, 0) END AS amount
    FROM billed UNPIVOT INCLUDE NULLS (paid FOR charge IN (COLUMNS(* EXCLUDE (trip, period))))
)
SELECT period, replace(charge, 'total_amount', 'unitemised') AS charge,
    count(*) FILTER (abs(amount) > 0.005) AS charged_trips, avg(amount) AS avg_amount
FROM charges LEFT JOIN amounts USING (period, charge)
GROUP BY ALL
