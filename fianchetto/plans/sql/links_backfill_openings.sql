-- The opening link table plus every missing (puzzle, opening) pair of the catalogue, unrated.
WITH tags AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening, rating FROM stored_puzzles)
SELECT puzzle_id, opening, rating FROM stored_opening_links
UNION ALL
SELECT t.puzzle_id, t.opening, NULL::INTEGER FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM stored_opening_links l WHERE l.puzzle_id = t.puzzle_id AND l.opening = t.opening)
