-- Both link tables after the migration: stored links and missing pairs, all with their puzzle's current rating.
WITH pairs AS (
  SELECT 'theme' AS kind, puzzle_id, theme AS tag FROM stored_theme_links
  UNION SELECT 'opening', puzzle_id, opening FROM stored_opening_links
  UNION SELECT 'theme', puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) FROM stored_puzzles
  UNION SELECT 'opening', puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) FROM stored_puzzles)
SELECT kind, puzzle_id, tag, CAST(rating AS INTEGER) AS rating FROM pairs LEFT JOIN stored_puzzles USING (puzzle_id)
