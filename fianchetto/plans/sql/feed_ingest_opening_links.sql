-- The opening link table after the batch load: first write wins, nothing deleted.
WITH n AS (SELECT DISTINCT seq, puzzle_id, coalesce(fen, '') AS fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves,
       CAST(rating AS INTEGER) AS rating, list_filter(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS themes, list_filter(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS openings
FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL),
pairs AS (SELECT puzzle_id, unnest(openings) AS opening, rating, seq FROM n),
first AS (SELECT puzzle_id, opening, arg_min(rating, seq) AS rating FROM pairs GROUP BY puzzle_id, opening)
SELECT puzzle_id, opening, rating FROM stored_opening_links
UNION ALL
SELECT f.puzzle_id, f.opening, f.rating FROM first f
WHERE NOT EXISTS (SELECT 1 FROM stored_opening_links l WHERE l.puzzle_id = f.puzzle_id AND l.opening = f.opening)
