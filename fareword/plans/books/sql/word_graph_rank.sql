-- Ten steps of weighted PageRank over the links between neighbouring cleaned words.
WITH RECURSIVE
split AS (SELECT book_id, line_no, string_split(lower(line), ' ') AS pieces FROM book_lines),
tokens AS (
    SELECT book_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM split
),
words AS (
    SELECT * FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
        AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', word)
),
pairs AS (
    SELECT word AS a, lead(word) OVER (PARTITION BY book_id, line_no ORDER BY pos) AS b FROM words
),
edges AS MATERIALIZED (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM (SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst FROM pairs WHERE a <> b)
    GROUP BY src, dst
),
steps AS (
    SELECT 0 AS step, src AS word, count(*) AS neighbours, 1::DOUBLE AS score
    FROM edges
    GROUP BY src
    UNION ALL
    SELECT step + 1, dst, count(*), 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN edges ON src = word
    WHERE step < 10
    GROUP BY step, dst
)
SELECT word, neighbours, score FROM steps WHERE step = 10
