-- The lines come back from text files as they went in.
SELECT line FROM book_lines
