-- Every token with its position and the weight 1.
WITH split AS (SELECT book_id, line_no, string_split(line, ' ') AS pieces FROM book_lines),
tokens AS (
    SELECT book_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM split
)
SELECT *, 1::BIGINT AS n FROM tokens
