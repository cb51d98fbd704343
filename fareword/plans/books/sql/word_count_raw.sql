-- The count of every token as written.
WITH tokens AS (
    SELECT unnest(string_split(line, ' ')) AS word FROM book_lines
)
SELECT word, count(*) AS n FROM tokens GROUP BY word
