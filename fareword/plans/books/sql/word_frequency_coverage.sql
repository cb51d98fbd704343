-- Cleaned words by frequency, with the share of the text covered so far.
WITH tokens AS (
    SELECT unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word, n, row_number() OVER ranking AS word_rank,
    sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM counts
WINDOW ranking AS (ORDER BY n DESC, word)
