-- The columns and the row count of each monthly file.
WITH files AS (
    SELECT '2019' AS period, count(*) AS trips FROM trips_2019
    UNION ALL
    SELECT '2025', count(*) FROM trips_2025
)
SELECT period, column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(data_type) END AS data_type,
    trips
FROM files JOIN information_schema.columns ON table_name = 'trips_' || period
