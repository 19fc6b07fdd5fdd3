-- Distinct records that cannot be loaded, with the reason.
SELECT DISTINCT seq, puzzle_id,
       CASE WHEN puzzle_id IS NULL OR puzzle_id = '' THEN 'missing_id' ELSE 'missing_rating' END AS reason,
       source_file, landed_at
FROM puzzle_feed WHERE puzzle_id IS NULL OR puzzle_id = '' OR rating IS NULL
