-- Every opening link with its puzzle's current rating (NULL for unknown ids).
SELECT l.puzzle_id, l.opening, p.rating FROM stored_opening_links l LEFT JOIN stored_puzzles p ON p.puzzle_id = l.puzzle_id
