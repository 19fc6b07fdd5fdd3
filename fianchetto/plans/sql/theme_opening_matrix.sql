-- Per co-occurring (theme, opening) pair: puzzles and rating range.
WITH t AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS theme, rating FROM stored_puzzles),
o AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening FROM stored_puzzles)
SELECT theme, opening, count(*) AS puzzles, min(rating) AS min_rating, max(rating) AS max_rating
FROM t JOIN o USING (puzzle_id) GROUP BY theme, opening
