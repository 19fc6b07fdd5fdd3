-- Stored puzzles rated 1000 to 2000 whose own theme tokens include 'fork'.
SELECT puzzle_id, fen, moves, rating, themes, opening_tags FROM stored_puzzles
WHERE rating BETWEEN 1000 AND 2000 AND list_contains(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), 'fork')
