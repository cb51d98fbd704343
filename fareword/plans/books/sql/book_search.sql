-- The ten best books for every title by BM25, found by scoring every book that holds a search word.
WITH texts AS (
    SELECT false AS is_title, book_id, line AS text FROM book_lines
    UNION ALL
    SELECT true, book_id, title FROM books
),
pieces AS (SELECT is_title, book_id, unnest(string_split(lower(text), ' ')) AS piece FROM texts),
counts AS (
    SELECT is_title, book_id,
        regexp_replace(piece, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS word, count(*) AS tf
    FROM pieces
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
postings AS (
    SELECT book_id, word, tf::DOUBLE AS tf, count(*) OVER (PARTITION BY word)::DOUBLE AS df,
        sum(tf) OVER (PARTITION BY book_id)::DOUBLE AS len,
        count(DISTINCT book_id) OVER () AS n_books, sum(tf) OVER () AS n_words
    FROM counts
    WHERE NOT is_title
),
scores AS (
    SELECT title.book_id AS search_id, p.book_id,
        sum(ln(1 + (n_books - df + 0.5) / (df + 0.5))
            * 2.2 * p.tf / (p.tf + 0.3 + 0.9 * len * n_books / n_words)) AS score
    FROM counts AS title JOIN postings AS p USING (word)
    WHERE title.is_title
    GROUP BY ALL
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, book_id)::INT
        AS hit_rank,
    book_id, score
FROM scores
QUALIFY hit_rank <= 10
