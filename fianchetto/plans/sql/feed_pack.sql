-- Per UTC landing day: files, rows with replays, and distinct records of the feed.
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on, count(DISTINCT source_file) AS source_files, count(*) AS rows,
       count(DISTINCT seq) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM puzzle_feed GROUP BY 1
