-- The landing-page summary row.
WITH c AS (SELECT count(*) AS n, coalesce(min(rating), 0) AS lo,
                  coalesce(nullif(max(rating), 0), 3000) AS hi FROM stored_puzzles),
t AS (SELECT count(DISTINCT x) AS n FROM (SELECT unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS x FROM stored_puzzles)),
o AS (SELECT count(DISTINCT x) AS n FROM (SELECT unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS x FROM stored_puzzles))
SELECT c.n AS puzzle_count,
       CASE WHEN c.n >= 1000 THEN CAST(c.n // 1000 AS VARCHAR) || 'K+' ELSE CAST(c.n AS VARCHAR) END AS puzzle_label,
       t.n AS theme_count, o.n AS opening_count, format('{:,}', o.n) AS opening_label,
       c.lo AS rating_min, c.hi AS rating_max, CAST(c.lo AS VARCHAR) || ' – ' || CAST(c.hi AS VARCHAR) AS rating_label
FROM c, t, o
