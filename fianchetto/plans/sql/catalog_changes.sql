-- Puzzles the batch load inserts or changes, with old and new ratings.
WITH r AS (WITH n AS (SELECT DISTINCT seq, puzzle_id, coalesce(fen, '') AS fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves,
       CAST(rating AS INTEGER) AS rating, list_filter(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS themes, list_filter(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS openings
FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL),
newest AS (SELECT puzzle_id, arg_max(fen, seq) AS fen, arg_max(moves, seq) AS moves,
                  arg_max(rating, seq) AS rating, arg_max(themes, seq) AS themes,
                  arg_max(openings, seq) AS openings, max(seq) AS seq FROM n GROUP BY puzzle_id),
s AS (SELECT puzzle_id, fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves, rating, list_filter(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS themes,
       list_filter(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS openings, NULL::BIGINT AS seq FROM stored_puzzles)
SELECT * FROM newest
UNION ALL
SELECT * FROM s WHERE puzzle_id NOT IN (SELECT puzzle_id FROM newest)),
s AS (SELECT puzzle_id, fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves, rating, list_filter(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS themes,
       list_filter(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS openings, NULL::BIGINT AS seq FROM stored_puzzles)
SELECT r.puzzle_id,
       CASE WHEN s.puzzle_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       s.rating AS old_rating, r.rating AS new_rating
FROM r LEFT JOIN s ON s.puzzle_id = r.puzzle_id
WHERE s.puzzle_id IS NULL
   OR coalesce(r.fen, '') <> coalesce(s.fen, '') OR r.moves <> s.moves
   OR r.rating IS DISTINCT FROM s.rating OR r.themes <> s.themes OR r.openings <> s.openings
