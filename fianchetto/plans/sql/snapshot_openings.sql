-- Sorted distinct opening tokens of the catalogue.
SELECT DISTINCT unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS name FROM stored_puzzles ORDER BY name
