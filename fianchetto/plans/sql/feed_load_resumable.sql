-- Per landed file its rows, records, rejects and puzzles, and how many of its records are the newest of their puzzle.
WITH f AS (SELECT source_file, seq, puzzle_id, puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL AS valid FROM puzzle_feed),
newest AS (SELECT puzzle_id, max(seq) AS top FROM f WHERE valid GROUP BY puzzle_id)
SELECT source_file, count(*) AS rows, count(DISTINCT seq) AS records, count(DISTINCT seq) FILTER (NOT valid) AS rejects,
       count(DISTINCT puzzle_id) FILTER (valid) AS puzzles, count(DISTINCT seq) FILTER (valid AND seq = top) AS newest
FROM f LEFT JOIN newest USING (puzzle_id) GROUP BY source_file
