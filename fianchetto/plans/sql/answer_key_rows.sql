-- Numbered puzzles of each request's answer key with the numbered solution line.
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
known AS (SELECT DISTINCT s.request_id, s.position, s.puzzle_id, s.saved_at FROM saved_picks s
          WHERE s.request_id IN (SELECT request_id FROM requests)),
latest AS (SELECT k.* FROM known k
           JOIN (SELECT request_id, max(saved_at) AS saved_at FROM known GROUP BY request_id) x
           USING (request_id, saved_at)),
kept AS (SELECT l.request_id, l.position AS old_position, l.puzzle_id, p.rating
         FROM latest l JOIN stored_puzzles p USING (puzzle_id)),
saved AS (SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY old_position, puzzle_id) AS INTEGER) AS position,
                 puzzle_id, rating, 'saved' AS source FROM kept),
ex AS (SELECT * FROM saved
       UNION ALL
       SELECT request_id, position, puzzle_id, rating, 'fresh' FROM sel
       WHERE request_id NOT IN (SELECT request_id FROM saved)),
sheet AS (
  SELECT ex.request_id, ex.position AS number, ex.puzzle_id, ex.rating, p.fen, list_filter(regexp_split_to_array(coalesce(p.moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS toks,
         CASE WHEN split_part(coalesce(p.fen, ''), ' ', 2) = 'b' THEN 1 ELSE 0 END AS b, coalesce(TRY_CAST(string_split(coalesce(p.fen, ''), ' ')[6] AS INTEGER), 1) AS f,
         coalesce(nullif(r.theme, ''), 'All themes') || '  |  ' || coalesce(nullif(r.opening, ''), 'All openings')
           || '  |  Rating ' || CAST(r.min_rating AS VARCHAR) || ' - ' || CAST(r.max_rating AS VARCHAR) AS summary
  FROM ex JOIN r USING (request_id) JOIN stored_puzzles p USING (puzzle_id)),
sizes AS (SELECT request_id, count(*) AS set_size FROM ex GROUP BY request_id)
SELECT request_id, CAST(number AS INTEGER) AS number, puzzle_id, rating,
       CASE WHEN (b + CASE WHEN len(toks) > 0 THEN 1 ELSE 0 END) % 2 = 0 THEN 'White to move' ELSE 'Black to move' END AS side_to_move,
       CASE WHEN len(toks) <= 1 THEN '-' ELSE array_to_string(list_transform(toks[2:], lambda tok, j:
            CASE WHEN (j + b) % 2 = 0 THEN CAST(f + (j + b) // 2 AS VARCHAR) || '. ' || tok
                 WHEN j = 1 THEN CAST(f + (j + b) // 2 AS VARCHAR) || '... ' || tok
                 ELSE tok END), ' ') END AS solution,
       CAST(set_size AS INTEGER) AS set_size, summary
FROM sheet JOIN sizes USING (request_id)
