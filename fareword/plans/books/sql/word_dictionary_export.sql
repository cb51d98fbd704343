-- The cleaned vocabulary with each word's position, counts and first use.
WITH tokens AS (
    SELECT book_id, line_no, unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
)
SELECT word, row_number() OVER (ORDER BY word) AS position, count(*) AS n,
    count(DISTINCT book_id) AS book_count, min(book_id) AS first_book_id,
    first(line_no ORDER BY book_id, line_no) AS first_line_no
FROM words
GROUP BY word
