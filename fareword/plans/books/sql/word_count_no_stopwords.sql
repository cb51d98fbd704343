-- The count of every lower-cased token that isn't a stop word.
WITH tokens AS (
    SELECT unnest(string_split(lower(line), ' ')) AS word FROM book_lines
)
SELECT word, count(*) AS n
FROM tokens
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
GROUP BY word
