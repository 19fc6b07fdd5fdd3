-- Per landing hour: rows, distinct records, rejects, replays, and late records by their first hour.
WITH h AS (SELECT date_trunc('hour', landed_at) AS hour_start, * FROM puzzle_feed),
per AS (SELECT hour_start, count(*) AS rows, count(DISTINCT seq) AS records,
               count(DISTINCT seq) FILTER (WHERE puzzle_id IS NULL OR puzzle_id = '' OR rating IS NULL) AS rejects
        FROM h GROUP BY hour_start),
r AS (SELECT seq, any_value(puzzle_id) AS puzzle_id, min(landed_at) AS landed_at FROM puzzle_feed
      WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL GROUP BY seq),
late AS (SELECT a.seq, a.landed_at FROM r a JOIN r b ON a.puzzle_id = b.puzzle_id AND b.landed_at < a.landed_at
         GROUP BY a.seq, a.landed_at HAVING max(b.seq) > a.seq),
lh AS (SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS late FROM late GROUP BY 1)
SELECT per.hour_start, rows, records, rejects, rows - records AS replays, coalesce(lh.late, 0) AS late
FROM per LEFT JOIN lh USING (hour_start)
