-- The count of every lower-cased token.
WITH tokens AS (
    SELECT unnest(string_split(lower(line), ' ')) AS word FROM book_lines
)
SELECT word, count(*) AS n FROM tokens GROUP BY word
