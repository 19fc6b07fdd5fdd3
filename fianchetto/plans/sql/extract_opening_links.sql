-- Opening links rebuilt from the 1,000 lowest-rated puzzles alone.
WITH x AS (SELECT * FROM stored_puzzles ORDER BY rating ASC NULLS FIRST, puzzle_id LIMIT 1000)
SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening, rating FROM x
