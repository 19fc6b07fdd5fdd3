-- Rows and rated rows of the catalogue's three tables.
SELECT 'stored_puzzles' AS table_name, count(*) AS rows, count(rating) AS rated_rows FROM stored_puzzles
UNION ALL SELECT 'stored_theme_links', count(*), count(rating) FROM stored_theme_links
UNION ALL SELECT 'stored_opening_links', count(*), count(rating) FROM stored_opening_links
