-- Recurring pairs of neighbouring words against their count by chance.
WITH split AS (SELECT book_id, line_no, string_split(lower(line), ' ') AS pieces FROM book_lines),
tokens AS (
    SELECT book_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM split
),
marked AS (
    SELECT *,
        replace(regexp_extract(word, '(?s)[\pL\pM\pN](?:.*[\pL\pM\pN])?'), '’', chr(39)) AS bare,
        bare <> '' AND bare NOT IN (SELECT word FROM stop_words)
            AND word NOT IN (SELECT word FROM stop_words) AS clean
    FROM tokens
    WHERE word <> ''
),
pairs AS (
    SELECT word AS first_word, lead(word) OVER reading AS second_word
    FROM marked
    WINDOW reading AS (PARTITION BY book_id ORDER BY line_no, pos)
    QUALIFY clean AND lead(clean) OVER reading
),
counts AS (SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL),
compared AS (
    SELECT *,
        sum(n) OVER (PARTITION BY first_word) / sum(n) OVER ()
            * sum(n) OVER (PARTITION BY second_word) AS expected
    FROM counts
)
SELECT *, 2 * (n * ln(n / expected) - (n - expected)) AS score
FROM compared
WHERE n > 1 AND n > expected
