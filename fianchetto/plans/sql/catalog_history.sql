-- Every version of every puzzle: each record against all later records of its puzzle.
WITH n AS (SELECT DISTINCT seq, puzzle_id, coalesce(fen, '') AS fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves,
       CAST(rating AS INTEGER) AS rating, list_filter(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS themes, list_filter(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS openings
FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL),
s AS (SELECT puzzle_id, fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves, rating, list_filter(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS themes,
       list_filter(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), lambda v, i: list_position(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), v) = i) AS openings, NULL::BIGINT AS seq FROM stored_puzzles),
l AS (SELECT seq, min(landed_at) AS landed_at FROM puzzle_feed GROUP BY seq),
r AS (SELECT n.*, l.landed_at FROM n JOIN l USING (seq)),
p AS (SELECT a.seq, min(b.landed_at) AS valid_to FROM r a LEFT JOIN r b ON a.puzzle_id = b.puzzle_id AND b.seq > a.seq GROUP BY a.seq),
v AS (SELECT puzzle_id, seq, landed_at AS valid_from, valid_to, fen, moves, rating, themes, openings
      FROM r JOIN p USING (seq) WHERE valid_to IS NULL OR valid_to > landed_at
      UNION ALL
      SELECT puzzle_id, NULL, NULL, (SELECT min(landed_at) FROM r WHERE r.puzzle_id = s.puzzle_id), fen, moves, rating, themes, openings FROM s)
SELECT puzzle_id, CAST(row_number() OVER (PARTITION BY puzzle_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       seq, valid_from, valid_to, fen, moves, rating, themes, openings FROM v
