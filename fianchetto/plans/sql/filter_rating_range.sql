-- Stored puzzles rated 1200 to 1300, both ends included.
SELECT puzzle_id, fen, moves, rating, themes, opening_tags FROM stored_puzzles WHERE rating BETWEEN 1200 AND 1300
