-- Rows written per snapshot table, each the row count of the table's defining query.
WITH x AS (SELECT * FROM stored_puzzles ORDER BY rating ASC NULLS FIRST, puzzle_id LIMIT 1000)
SELECT 'state_themes' AS table_name, count(DISTINCT t) AS rows FROM (SELECT unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS t FROM stored_puzzles)
UNION ALL SELECT 'state_openings', count(DISTINCT t) FROM (SELECT unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS t FROM stored_puzzles)
UNION ALL SELECT 'state_rating_bounds', 1
UNION ALL SELECT 'state_puzzle_count', 1
UNION ALL SELECT 'extract_puzzles', count(*) FROM x
UNION ALL SELECT 'extract_theme_links', count(*) FROM (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) FROM x)
UNION ALL SELECT 'extract_opening_links', count(*) FROM (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) FROM x)
