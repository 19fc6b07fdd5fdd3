-- Puzzles and rating range per theme ('' when untagged) and solution length.
WITH p AS (SELECT puzzle_id, rating, greatest(len(list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) - 1, 0) AS solution_plies,
                  list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS th FROM stored_puzzles),
t AS (SELECT DISTINCT puzzle_id, rating, solution_plies,
             unnest(CASE WHEN len(th) > 0 THEN th ELSE [''] END) AS theme FROM p)
SELECT theme, solution_plies, count(*) AS puzzles, min(rating) AS min_rating, max(rating) AS max_rating
FROM t GROUP BY theme, solution_plies
