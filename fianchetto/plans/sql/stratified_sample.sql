-- Brute force of the flagship sample: 'fork' over 1000..2000, n = 20 (20 buckets of 50).
WITH m AS (SELECT *, least((rating - 1000) // 50, 19) AS bucket FROM stored_puzzles
           WHERE rating BETWEEN 1000 AND 2000 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork')),
t AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY rating, puzzle_id) = 1 AS first FROM m),
u AS (SELECT *, CASE WHEN first THEN 0 ELSE 1 END AS tier,
             row_number() OVER (ORDER BY CASE WHEN first THEN 0 ELSE 1 END, rating, puzzle_id) AS pick FROM t)
SELECT CAST(row_number() OVER (ORDER BY rating, puzzle_id) AS INTEGER) AS position,
       puzzle_id, fen, moves, rating, themes, opening_tags, CAST(bucket AS INTEGER) AS bucket, CAST(tier AS INTEGER) AS tier
FROM u WHERE pick <= 20
