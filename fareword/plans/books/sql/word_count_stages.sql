-- What each of the four cleaning stages leaves.
WITH raw AS (SELECT unnest(string_split(line, ' ')) AS word FROM book_lines),
lowered AS (SELECT unnest(string_split(lower(line), ' ')) AS word FROM book_lines),
unstopped AS (
    SELECT * FROM lowered
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
),
tokens AS (
    SELECT 'raw' AS stage, word FROM raw
    UNION ALL SELECT 'lower', word FROM lowered
    UNION ALL SELECT 'no_stopwords', word FROM unstopped
    UNION ALL SELECT 'no_punctuation', word FROM unstopped
    WHERE NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
),
counts AS (SELECT stage, word, count(*) AS n FROM tokens GROUP BY ALL)
SELECT stage, coalesce(sum(n), 0)::BIGINT AS tokens, count(word) AS distinct_words,
    first(word ORDER BY n DESC, word) AS top_word, max(n) AS top_n
FROM (VALUES ('raw'), ('lower'), ('no_stopwords'), ('no_punctuation')) stages(stage)
LEFT JOIN counts USING (stage)
GROUP BY stage
