-- One row per seq with every column of the record (replays are exact copies).
SELECT DISTINCT * FROM puzzle_feed
