-- The ten words of each book with the highest count times inverse book frequency.
WITH tokens AS (
    SELECT book_id, unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
),
counts AS (
    SELECT book_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS book_count
    FROM words
    GROUP BY book_id, word
),
scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT book_id) FROM counts) / book_count) AS score FROM counts
)
SELECT book_id,
    (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word))::INT
        AS word_rank,
    word, n, book_count, score
FROM scored
QUALIFY word_rank <= 10
