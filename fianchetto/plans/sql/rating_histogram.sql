-- Rated puzzles per 100-point band.
SELECT (rating // 100) * 100 AS band_start, count(*) AS puzzles FROM stored_puzzles
WHERE rating IS NOT NULL GROUP BY 1
