-- The ten most frequent words of each book, without the stop words of its language.
WITH tokens AS (
    SELECT book_id, unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
counts AS (
    SELECT book_id, word, count(*) AS n
    FROM tokens LEFT JOIN books USING (book_id) ANTI JOIN stop_words USING (word, lang)
    WHERE NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
    GROUP BY ALL
)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word))::INT AS word_rank,
    word, n
FROM counts
QUALIFY word_rank <= 10
