-- Puzzles with a 'fork' theme link rated 1000 to 2000 and any 'Harbor_Gambit' opening link.
SELECT p.puzzle_id, p.fen, p.moves, p.rating, p.themes, p.opening_tags FROM stored_puzzles p
WHERE EXISTS (SELECT 1 FROM stored_theme_links l WHERE l.puzzle_id = p.puzzle_id
              AND l.theme = 'fork' AND l.rating BETWEEN 1000 AND 2000)
  AND EXISTS (SELECT 1 FROM stored_opening_links o WHERE o.puzzle_id = p.puzzle_id
              AND o.opening = 'Harbor_Gambit')
