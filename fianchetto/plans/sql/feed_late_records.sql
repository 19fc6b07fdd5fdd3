-- Valid records landed after a newer record of the same puzzle (brute force).
WITH r AS (SELECT seq, any_value(puzzle_id) AS puzzle_id, min(landed_at) AS landed_at FROM puzzle_feed
           WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL GROUP BY seq)
SELECT a.seq, a.puzzle_id, a.landed_at, max(b.seq) AS newer_seq, true AS superseded
FROM r a JOIN r b ON a.puzzle_id = b.puzzle_id AND b.landed_at < a.landed_at
GROUP BY a.seq, a.puzzle_id, a.landed_at
HAVING max(b.seq) > a.seq
