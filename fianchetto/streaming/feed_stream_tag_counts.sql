-- Puzzles per theme token, each puzzle counted by its newest valid record.
WITH v AS (SELECT DISTINCT seq, puzzle_id, themes FROM puzzle_feed
           WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL),
n AS (SELECT puzzle_id, arg_max(coalesce(themes, []::VARCHAR[]), seq) AS themes FROM v GROUP BY puzzle_id),
t AS (SELECT DISTINCT puzzle_id, unnest(flatten(list_transform(coalesce(themes, []::VARCHAR[]), lambda e:
        list_filter(regexp_split_to_array(coalesce(e, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))))
        AS theme FROM n)
SELECT theme, count(*) AS puzzles FROM t GROUP BY theme
