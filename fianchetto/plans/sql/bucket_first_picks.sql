-- The lowest-rated match of each non-empty bucket of the 'fork' request (n = 20).
WITH m AS (SELECT puzzle_id, rating, least((rating - 1000) // 50, 19) AS bucket FROM stored_puzzles
           WHERE rating BETWEEN 1000 AND 2000 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork'))
SELECT CAST(bucket AS INTEGER) AS bucket, arg_min(puzzle_id, (rating, puzzle_id)) AS puzzle_id,
       min(rating) AS rating, count(*) AS bucket_matches
FROM m GROUP BY bucket
