-- Positions 101 to 150 of the 'fork' matches over 1200..1600 in (rating, id) order.
WITH m AS (SELECT row_number() OVER (ORDER BY rating, puzzle_id) AS position, * FROM stored_puzzles
           WHERE rating BETWEEN 1200 AND 1600 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork'))
SELECT * FROM m WHERE position BETWEEN 101 AND 150
