-- Buckets of every requested parameter set that hold no puzzle.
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
p AS (SELECT puzzle_id, rating, list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS th, list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS op
      FROM stored_puzzles WHERE rating IS NOT NULL),
s AS (SELECT theme, opening, min_rating, max_rating, n_puzzles, w, k, count(*) AS requests FROM g GROUP BY ALL),
e AS (SELECT *, unnest(generate_series(0, k - 1)) AS bucket FROM s),
r2 AS (SELECT *, min_rating + bucket * w AS low, CASE WHEN bucket = k - 1 THEN max_rating ELSE min_rating + bucket * w + w - 1 END AS high FROM e)
SELECT theme, opening, min_rating, max_rating, n_puzzles, requests, CAST(bucket AS INTEGER) AS bucket,
       CAST(low AS INTEGER) AS bucket_min, CAST(high AS INTEGER) AS bucket_max
FROM r2 g WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.rating BETWEEN g.low AND g.high
       AND (g.theme = '' OR list_contains(p.th, g.theme))
       AND (g.opening = '' OR list_contains(p.op, g.opening)))
