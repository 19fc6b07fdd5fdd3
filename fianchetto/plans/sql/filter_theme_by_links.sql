-- 'fork' theme links rated 1000 to 2000, answered with the puzzle's stored columns.
SELECT p.puzzle_id, p.fen, p.moves, p.rating, p.themes, p.opening_tags FROM stored_theme_links l JOIN stored_puzzles p ON p.puzzle_id = l.puzzle_id
WHERE l.theme = 'fork' AND l.rating BETWEEN 1000 AND 2000
