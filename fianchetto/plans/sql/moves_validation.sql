-- Identified records whose move list is empty or holds a token that is not a coordinate move.
WITH d AS (SELECT DISTINCT seq, puzzle_id, moves FROM puzzle_feed WHERE puzzle_id IS NOT NULL AND puzzle_id <> ''),
t AS (SELECT seq, puzzle_id, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS toks FROM d),
b AS (SELECT seq, puzzle_id, toks,
             list_filter(toks, lambda tok: NOT regexp_full_match(tok, '[a-h][1-8][a-h][1-8][qrbn]?')
                                           OR substr(tok, 1, 2) = substr(tok, 3, 2)) AS bad FROM t)
SELECT seq, puzzle_id, CASE WHEN len(toks) = 0 THEN 'empty' ELSE 'bad_token' END AS problem,
       CASE WHEN len(toks) = 0 THEN NULL ELSE bad[1] END AS token
FROM b WHERE len(toks) = 0 OR len(bad) > 0
