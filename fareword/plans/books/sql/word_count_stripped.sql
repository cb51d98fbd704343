-- The count of every word without the punctuation around it.
WITH pieces AS (
    SELECT unnest(string_split_regex(replace(lower(line), '’', ''''), '[ \t\x{A0}]')) AS piece
    FROM book_lines
)
SELECT regexp_replace(piece, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS word, count(*) AS n
FROM pieces
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
GROUP BY word
