-- The theme link table plus every missing (puzzle, theme) pair of the catalogue, unrated.
WITH tags AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS theme, rating FROM stored_puzzles)
SELECT puzzle_id, theme, rating FROM stored_theme_links
UNION ALL
SELECT t.puzzle_id, t.theme, NULL::INTEGER FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM stored_theme_links l WHERE l.puzzle_id = t.puzzle_id AND l.theme = t.theme)
