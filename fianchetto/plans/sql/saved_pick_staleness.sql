-- Picks of each request's latest save that are gone or no longer match the request.
WITH b AS (SELECT coalesce(min(rating), 0) AS blo, coalesce(nullif(max(rating), 0), 3000) AS bhi FROM stored_puzzles),
r0 AS (SELECT request_id, coalesce(theme, '') AS theme, coalesce(opening, '') AS opening,
              least(greatest(coalesce(min_rating, blo), blo), bhi) AS a,
              least(greatest(coalesce(max_rating, bhi), blo), bhi) AS c,
              least(greatest(coalesce(n_puzzles, 20), 1), 100) AS n_puzzles
       FROM requests, b),
r AS (SELECT request_id, theme, opening, CAST(least(a, c) AS INTEGER) AS min_rating,
             CAST(greatest(a, c) AS INTEGER) AS max_rating, CAST(n_puzzles AS INTEGER) AS n_puzzles FROM r0),
known AS (SELECT DISTINCT s.request_id, s.position, s.puzzle_id, s.saved_at FROM saved_picks s
          WHERE s.request_id IN (SELECT request_id FROM requests)),
latest AS (SELECT k.* FROM known k
           JOIN (SELECT request_id, max(saved_at) AS saved_at FROM known GROUP BY request_id) x
           USING (request_id, saved_at))
SELECT l.request_id, l.position, l.puzzle_id,
       CASE WHEN p.puzzle_id IS NULL THEN 'missing' ELSE 'out_of_filter' END AS problem
FROM latest l JOIN r USING (request_id) LEFT JOIN stored_puzzles p USING (puzzle_id)
WHERE p.puzzle_id IS NULL
   OR NOT (p.rating IS NOT NULL AND p.rating BETWEEN r.min_rating AND r.max_rating
           AND (r.theme = '' OR list_contains(list_filter(regexp_split_to_array(coalesce(p.themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), r.theme))
           AND (r.opening = '' OR list_contains(list_filter(regexp_split_to_array(coalesce(p.opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), r.opening)))
