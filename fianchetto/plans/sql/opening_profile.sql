-- Per opening token: puzzles, rated puzzles, rating range and mean.
WITH tags AS (SELECT DISTINCT puzzle_id, unnest(list_filter(regexp_split_to_array(coalesce(opening_tags, ''), '[\t-\r\x{85}\pZ]+'), lambda tok: tok <> '')) AS opening, rating FROM stored_puzzles)
SELECT opening, count(*) AS puzzles, count(rating) AS rated, min(rating) AS min_rating,
       max(rating) AS max_rating, avg(rating) AS avg_rating
FROM tags GROUP BY opening
