-- Per puzzle id: versions, seq span, first and newest ratings, distinct ratings.
WITH r AS (SELECT DISTINCT seq, puzzle_id, rating FROM puzzle_feed
           WHERE puzzle_id IS NOT NULL AND puzzle_id <> '' AND rating IS NOT NULL)
SELECT puzzle_id, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(rating, seq) AS first_rating, arg_max(rating, seq) AS last_rating,
       count(DISTINCT rating) AS distinct_ratings
FROM r GROUP BY puzzle_id
