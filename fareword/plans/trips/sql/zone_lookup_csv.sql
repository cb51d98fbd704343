-- The first four fields of every CSV line after the header.
WITH split AS (
    SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND trim(line, ' ') <> ''
),
unquoted AS (
    SELECT [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN written] AS fields
    FROM split
)
SELECT try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS LocationID,
    fields[2] AS Borough, fields[3] AS Zone, fields[4] AS service_zone
FROM unquoted
