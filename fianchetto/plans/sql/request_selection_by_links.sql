-- Brute force of the per-request sampler on the link tables' copied ratings.
WITH b AS (SELECT coalesce(min(rating), 0) AS blo, coalesce(nullif(max(rating), 0), 3000) AS bhi FROM stored_puzzles),
r0 AS (SELECT request_id, coalesce(theme, '') AS theme, coalesce(opening, '') AS opening,
              least(greatest(coalesce(min_rating, blo), blo), bhi) AS a,
              least(greatest(coalesce(max_rating, bhi), blo), bhi) AS c,
              least(greatest(coalesce(n_puzzles, 20), 1), 100) AS n_puzzles
       FROM requests, b),
r AS (SELECT request_id, theme, opening, CAST(least(a, c) AS INTEGER) AS min_rating,
             CAST(greatest(a, c) AS INTEGER) AS max_rating, CAST(n_puzzles AS INTEGER) AS n_puzzles FROM r0),
g AS (SELECT *, greatest((max_rating - min_rating) // least(n_puzzles, 30), 1) AS w,
             least(n_puzzles, 30, max_rating - min_rating + 1) AS k FROM r),
p AS (SELECT puzzle_id, rating FROM stored_puzzles),
cand AS (
  SELECT g.request_id, l.puzzle_id, l.rating AS score FROM g
  JOIN stored_theme_links l ON g.theme <> '' AND l.theme = g.theme AND l.rating BETWEEN g.min_rating AND g.max_rating
  WHERE EXISTS (SELECT 1 FROM p WHERE p.puzzle_id = l.puzzle_id)
    AND (g.opening = '' OR EXISTS (SELECT 1 FROM stored_opening_links o
                                   WHERE o.puzzle_id = l.puzzle_id AND o.opening = g.opening))
  UNION ALL
  SELECT g.request_id, o.puzzle_id, o.rating FROM g
  JOIN stored_opening_links o ON g.theme = '' AND g.opening <> '' AND o.opening = g.opening
       AND o.rating BETWEEN g.min_rating AND g.max_rating
  WHERE EXISTS (SELECT 1 FROM p WHERE p.puzzle_id = o.puzzle_id)
  UNION ALL
  SELECT g.request_id, p.puzzle_id, p.rating FROM g
  JOIN p ON g.theme = '' AND g.opening = '' AND p.rating BETWEEN g.min_rating AND g.max_rating),
m AS (SELECT c.request_id, g.n_puzzles, c.puzzle_id, c.score, p.rating,
             least((c.score - g.min_rating) // g.w, g.k - 1) AS bucket
      FROM cand c JOIN g USING (request_id) JOIN p USING (puzzle_id)),
t AS (SELECT *, row_number() OVER (PARTITION BY request_id, bucket ORDER BY score, puzzle_id) = 1 AS first FROM m),
u AS (SELECT *, CASE WHEN first THEN 0 ELSE 1 END AS tier,
             row_number() OVER (PARTITION BY request_id ORDER BY CASE WHEN first THEN 0 ELSE 1 END, score, puzzle_id) AS pick
      FROM t),
sel AS (SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rating, puzzle_id) AS INTEGER) AS position,
               puzzle_id, rating, CAST(tier AS INTEGER) AS tier, CAST(score AS INTEGER) AS link_rating
        FROM u WHERE pick <= n_puzzles)
SELECT request_id, position, puzzle_id, rating, tier, link_rating FROM sel
