-- The ten most frequent cleaned words.
WITH tokens AS (
    SELECT unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
)
SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word LIMIT 10
