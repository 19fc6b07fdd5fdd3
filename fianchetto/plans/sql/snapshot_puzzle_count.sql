-- Number of stored puzzles.
SELECT count(*) AS total FROM stored_puzzles
