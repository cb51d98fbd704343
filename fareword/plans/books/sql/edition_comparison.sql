-- Length, vocabulary and shared words of each translation and its original.
WITH tokens AS (
    SELECT book_id, unnest(string_split(lower(line), ' ')) AS word FROM book_lines
),
counts AS (
    SELECT book_id, word, count(*) AS n
    FROM tokens LEFT JOIN books USING (book_id) ANTI JOIN stop_words USING (word, lang)
    WHERE NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
    GROUP BY ALL
),
editions AS (
    SELECT book_id, original_id, coalesce(sum(n), 0)::BIGINT AS tokens,
        count(word) AS distinct_words, list(word) AS vocabulary
    FROM books LEFT JOIN counts USING (book_id)
    GROUP BY ALL
)
SELECT t.book_id, t.original_id, t.tokens, t.distinct_words,
    o.tokens AS original_tokens, o.distinct_words AS original_distinct_words,
    list_count(list_intersect(t.vocabulary, o.vocabulary)) AS shared_words
FROM editions t JOIN editions o ON o.book_id = t.original_id
