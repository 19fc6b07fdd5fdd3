-- Top-up of the 'fork' and 'Harbor_Gambit' request over 1000..2000, n = 100 (30 buckets of 33).
WITH m AS (SELECT puzzle_id, rating, least((rating - 1000) // 33, 29) AS bucket FROM stored_puzzles
           WHERE rating BETWEEN 1000 AND 2000 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork')
             AND list_contains(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'Harbor_Gambit')),
t AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY rating, puzzle_id) = 1 AS first FROM m),
picked AS (SELECT count(*) AS c FROM t WHERE first),
rest AS (SELECT puzzle_id, rating, row_number() OVER (ORDER BY rating, puzzle_id) AS fill_rank FROM t WHERE NOT first)
SELECT CAST(fill_rank AS INTEGER) AS fill_rank, puzzle_id, rating FROM rest, picked WHERE fill_rank <= 100 - picked.c
