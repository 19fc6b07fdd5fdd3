-- Tag spellings that differ only in case, with the puzzles and requests each group touches.
WITH tagged AS (SELECT DISTINCT puzzle_id, unnest(list_concat(list_filter(regexp_split_to_array(coalesce(themes, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''), list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> ''))) AS spelling
                FROM stored_puzzles),
asked AS (SELECT request_id, theme AS spelling FROM requests WHERE theme IS NOT NULL AND theme <> ''
          UNION ALL
          SELECT request_id, opening FROM requests WHERE opening IS NOT NULL AND opening <> ''),
spellings AS (SELECT DISTINCT spelling, lower(spelling) AS folded
              FROM (SELECT spelling FROM tagged UNION ALL SELECT spelling FROM asked)),
groups AS (SELECT folded, list_sort(list(spelling)) AS spellings FROM spellings
           GROUP BY folded HAVING count(*) >= 2)
SELECT g.folded, g.spellings,
       (SELECT count(DISTINCT t.puzzle_id) FROM tagged t JOIN spellings s USING (spelling)
        WHERE s.folded = g.folded) AS catalogue_puzzles,
       (SELECT count(DISTINCT a.request_id) FROM asked a JOIN spellings s USING (spelling)
        WHERE s.folded = g.folded) AS requests
FROM groups g
