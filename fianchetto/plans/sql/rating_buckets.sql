-- Matches of the 'fork' request over 1000..2000 (n = 20) with their bucket.
SELECT puzzle_id, rating, CAST(least((rating - 1000) // greatest(1000 // 20, 1), 19) AS INTEGER) AS bucket
FROM stored_puzzles WHERE rating BETWEEN 1000 AND 2000 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork')
