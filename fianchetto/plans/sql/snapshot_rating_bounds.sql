-- Lowest and highest rating, with the 0 and 3000 fallbacks.
SELECT coalesce(min(rating), 0) AS min_rating, coalesce(nullif(max(rating), 0), 3000) AS max_rating
FROM stored_puzzles
