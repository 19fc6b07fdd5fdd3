-- Quartiles of new puzzles' ratings per theme and landing week, and their change.
WITH n AS (SELECT puzzle_id, seq, landed_at, CAST(rating AS INTEGER) AS rating, list_filter(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), lambda v, i: list_position(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e: list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))), v) = i) AS themes
           FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL
             AND puzzle_id NOT IN (SELECT puzzle_id FROM stored_puzzles)),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY puzzle_id ORDER BY landed_at, seq) = 1),
t AS (SELECT unnest(themes) AS theme, CAST(date_trunc('week', landed_at) AS DATE) AS week_start, rating FROM f),
q AS (SELECT theme, week_start, count(*) AS puzzles, list_sort(list(rating)) AS r FROM t GROUP BY ALL),
w AS (SELECT theme, week_start, puzzles, r[(puzzles + 3) // 4] AS q1, r[(puzzles + 1) // 2] AS median, r[(3 * puzzles + 3) // 4] AS q3 FROM q)
SELECT w.theme, w.week_start, w.puzzles, w.q1, w.median, w.q3, w.q3 - w.q1 AS spread, w.median - l.median AS median_change,
       (w.q3 - w.q1) - (l.q3 - l.q1) AS spread_change
FROM w LEFT JOIN w l ON l.theme = w.theme AND l.week_start = w.week_start - 7
