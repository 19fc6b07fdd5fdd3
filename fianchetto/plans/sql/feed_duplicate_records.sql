-- Sequence numbers landed more than once.
SELECT seq, any_value(puzzle_id) AS puzzle_id, count(*) AS copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM puzzle_feed GROUP BY seq HAVING count(*) > 1
