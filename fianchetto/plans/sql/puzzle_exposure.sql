-- How often each puzzle is selected, over all requests.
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
t AS (SELECT *, row_number() OVER (PARTITION BY request_id, bucket ORDER BY score, puzzle_id) = 1 AS first FROM m),
u AS (SELECT *, CASE WHEN first THEN 0 ELSE 1 END AS tier,
             row_number() OVER (PARTITION BY request_id ORDER BY CASE WHEN first THEN 0 ELSE 1 END, score, puzzle_id) AS pick
      FROM t),
sel AS (SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rating, puzzle_id) AS INTEGER) AS position,
               puzzle_id, rating, CAST(tier AS INTEGER) AS tier, CAST(score AS INTEGER) AS link_rating
        FROM u WHERE pick <= n_puzzles),
x AS (SELECT sel.puzzle_id, count(*) AS requests, count(DISTINCT (theme, opening, min_rating, max_rating, g.n_puzzles)) AS parameter_sets,
             max(requested_at) AS last_requested_at
      FROM sel JOIN g USING (request_id) JOIN (SELECT request_id, requested_at FROM requests) USING (request_id) GROUP BY sel.puzzle_id)
SELECT s.puzzle_id, s.rating, coalesce(x.requests, 0) AS requests, coalesce(x.parameter_sets, 0) AS parameter_sets, x.last_requested_at
FROM stored_puzzles s LEFT JOIN x USING (puzzle_id)
