-- Distinct records whose position text fails a check, naming the first failing check.
WITH d AS (SELECT DISTINCT seq, puzzle_id, fen FROM puzzle_feed),
f AS (SELECT *, string_split(fen, ' ') AS fs FROM d),
g AS (SELECT *, fs[1] AS pl, string_split(fs[1], '/') AS ranks FROM f),
c AS (SELECT seq, puzzle_id, fen,
  CASE WHEN fen IS NULL OR fen = '' THEN 'missing'
       WHEN len(fs) <> 6 THEN 'fields'
       WHEN len(ranks) <> 8 OR NOT list_bool_and(list_transform(ranks, lambda rk:
            regexp_full_match(rk, '[1-8PNBRQKpnbrqk]+') AND length(replace(replace(replace(replace(replace(replace(replace(replace(rk, '8', '........'), '7', '.......'), '6', '......'), '5', '.....'), '4', '....'), '3', '...'), '2', '..'), '1', '.')) = 8)) THEN 'placement'
       WHEN length(pl) - length(replace(pl, 'K', '')) <> 1 OR length(pl) - length(replace(pl, 'k', '')) <> 1 THEN 'kings'
       WHEN fs[2] NOT IN ('w', 'b') THEN 'side'
       WHEN NOT (fs[3] = '-' OR (regexp_full_match(fs[3], 'K?Q?k?q?') AND fs[3] <> '')) THEN 'castling'
       WHEN NOT (fs[4] = '-' OR regexp_full_match(fs[4], '[a-h][36]')) THEN 'en_passant'
       WHEN NOT regexp_full_match(fs[5], '[0-9]+') OR NOT regexp_full_match(fs[6], '[0-9]+')
            OR regexp_full_match(fs[6], '0+') THEN 'counters' END AS problem
  FROM g)
SELECT * FROM c WHERE problem IS NOT NULL
