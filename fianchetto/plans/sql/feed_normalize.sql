-- One normalised row per distinct seq of the loadable records.
SELECT DISTINCT seq, puzzle_id, coalesce(fen, '') AS fen, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS moves,
       CAST(rating AS INTEGER) AS rating, list_filter(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS themes, list_filter(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(opening_tags, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS openings
FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL
