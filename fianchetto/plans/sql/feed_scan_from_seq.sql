-- Distinct landed records from seq 0 on: the six record fields and seq.
SELECT DISTINCT seq, puzzle_id, fen, moves, rating, themes, opening_tags FROM puzzle_feed WHERE seq >= 0
