-- Disagreements between the opening link table and the catalogue's own tags and ratings.
WITH tags AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening, rating FROM stored_puzzles),
j AS (
  SELECT coalesce(l.puzzle_id, t.puzzle_id) AS puzzle_id, coalesce(l.opening, t.opening) AS opening,
         l.puzzle_id IS NOT NULL AS has_link, t.puzzle_id IS NOT NULL AS has_tag, l.rating AS link_rating
  FROM stored_opening_links l FULL OUTER JOIN tags t ON l.puzzle_id = t.puzzle_id AND l.opening = t.opening
), k AS (
  SELECT j.*, p.puzzle_id IS NOT NULL AS known, p.rating AS puzzle_rating
  FROM j LEFT JOIN stored_puzzles p ON p.puzzle_id = j.puzzle_id
), s AS (
  SELECT puzzle_id, opening,
    CASE WHEN has_link AND NOT known THEN 'orphan'
         WHEN has_link AND NOT has_tag THEN 'stale_tag'
         WHEN NOT has_link THEN 'missing'
         WHEN puzzle_rating IS NULL THEN NULL
         WHEN link_rating IS NULL THEN 'null_rating'
         WHEN link_rating <> puzzle_rating THEN 'stale_rating' END AS status,
    link_rating, puzzle_rating
  FROM k)
SELECT * FROM s WHERE status IS NOT NULL
