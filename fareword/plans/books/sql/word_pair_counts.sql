-- Pairs of neighbouring tokens within a book, unless either is a stop word or punctuation.
WITH split AS (SELECT book_id, line_no, string_split(lower(line), ' ') AS pieces FROM book_lines),
tokens AS (
    SELECT book_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM split
),
marked AS (
    SELECT *,
        word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
            AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word) AS clean
    FROM tokens
    WHERE word <> ''
),
pairs AS (
    SELECT word AS first_word, lead(word) OVER reading AS second_word
    FROM marked
    WINDOW reading AS (PARTITION BY book_id ORDER BY line_no, pos)
    QUALIFY clean AND lead(clean) OVER reading
)
SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL
