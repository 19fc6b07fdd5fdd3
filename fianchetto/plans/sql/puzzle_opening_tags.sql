-- One row per stored puzzle and distinct opening token, with the puzzle's rating.
SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening, rating FROM stored_puzzles
