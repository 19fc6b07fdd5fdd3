-- Matches per bucket 0..k-1 of every request, zero for empty buckets.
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
m AS (SELECT g.request_id, g.n_puzzles, g.k, p.puzzle_id, p.rating AS score, p.rating,
             least((p.rating - g.min_rating) // g.w, g.k - 1) AS bucket
      FROM g JOIN p ON p.rating BETWEEN g.min_rating AND g.max_rating
       AND (g.theme = '' OR list_contains(p.th, g.theme))
       AND (g.opening = '' OR list_contains(p.op, g.opening))),
c AS (SELECT request_id, bucket, count(*) AS matches FROM m GROUP BY request_id, bucket),
e AS (SELECT request_id, unnest(generate_series(0, k - 1)) AS bucket FROM g)
SELECT e.request_id, CAST(e.bucket AS INTEGER) AS bucket, coalesce(c.matches, 0) AS matches
FROM e LEFT JOIN c USING (request_id, bucket)
