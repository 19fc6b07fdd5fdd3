-- One row per stored puzzle and distinct theme token, with the puzzle's rating.
SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS theme, rating FROM stored_puzzles
