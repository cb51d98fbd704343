-- The first twenty tokens of each book.
WITH split AS (SELECT book_id, line_no, string_split(line, ' ') AS pieces FROM book_lines),
tokens AS (
    SELECT book_id, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        unnest(pieces) AS word
    FROM split
)
SELECT * FROM tokens QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_no, pos) <= 20
