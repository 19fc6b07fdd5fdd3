-- The 1,000 lowest-rated puzzles, NULL ratings first, ties by id.
SELECT * FROM stored_puzzles ORDER BY rating ASC NULLS FIRST, puzzle_id LIMIT 1000
