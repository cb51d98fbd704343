-- Cleaned word counts, from all files at once.
WITH lines AS (SELECT unnest(string_split_regex(content, '\r\n|\r|\n')) AS line FROM text_files),
tokens AS (
    SELECT unnest(string_split(lower(line), ' ')) AS word FROM lines
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
)
SELECT word, count(*) AS n FROM words GROUP BY word
