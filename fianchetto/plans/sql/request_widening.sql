-- Requests with too few matches, and the least widening that gives enough.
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
m AS (SELECT g.request_id, greatest(g.min_rating - p.rating, p.rating - g.max_rating, 0) AS far
      FROM g JOIN p ON (g.theme = '' OR list_contains(p.th, g.theme))
       AND (g.opening = '' OR list_contains(p.op, g.opening))),
o AS (SELECT request_id, far, row_number() OVER (PARTITION BY request_id ORDER BY far) AS place FROM m),
c AS (SELECT request_id, count(*) FILTER (far = 0) AS found, count(*) AS available FROM m GROUP BY request_id)
SELECT g.request_id, coalesce(c.found, 0) AS found, coalesce(c.available, 0) AS available, CAST(o.far AS INTEGER) AS widen_by,
       CASE WHEN o.far IS NOT NULL THEN CAST(greatest(g.min_rating - o.far, blo) AS INTEGER) END AS new_min_rating, CASE WHEN o.far IS NOT NULL THEN CAST(least(g.max_rating + o.far, bhi) AS INTEGER) END AS new_max_rating
FROM g CROSS JOIN b LEFT JOIN c USING (request_id) LEFT JOIN o ON o.request_id = g.request_id AND o.place = g.n_puzzles
WHERE coalesce(c.found, 0) < g.n_puzzles
