-- One row per move token of each stored puzzle, with mover and move number.
WITH p AS (SELECT puzzle_id, list_filter(regexp_split_to_array(coalesce(moves, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '') AS toks, CASE WHEN split_part(coalesce(fen, ''), ' ', 2) = 'b' THEN 1 ELSE 0 END AS b, coalesce(TRY_CAST(string_split(coalesce(fen, ''), ' ')[6] AS INTEGER), 1) AS f FROM stored_puzzles),
x AS (SELECT puzzle_id, b, f, unnest(generate_series(0, len(toks) - 1)) AS ply, unnest(toks) AS uci FROM p)
SELECT puzzle_id, CAST(ply AS INTEGER) AS ply, uci, ply = 0 AS is_trigger,
       CASE WHEN (ply + b) % 2 = 0 THEN 'w' ELSE 'b' END AS side, CAST(f + (ply + b) // 2 AS INTEGER) AS move_number
FROM x
