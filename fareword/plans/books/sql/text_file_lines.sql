-- The numbered lines of each file; a final line end starts no further line.
WITH split AS (SELECT file_id, string_split_regex(content, '\r\n|\r|\n') AS pieces FROM text_files),
files AS (SELECT file_id, if(pieces[-1] = '', pieces[:-2], pieces) AS lines FROM split)
SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
