-- Sheets of every theme's course: its puzzles by rating, dealt out in turn.
WITH t AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS theme, rating
           FROM stored_puzzles WHERE rating IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY theme ORDER BY rating, puzzle_id) - 1 AS r,
             (count(*) OVER (PARTITION BY theme) + 19) // 20 AS s FROM t)
SELECT theme, CAST(r % s + 1 AS INTEGER) AS sheet, CAST(r // s + 1 AS INTEGER) AS position, puzzle_id, rating FROM r
