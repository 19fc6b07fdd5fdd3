"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas, never with an inferred one, so a
landed file with an extra or missing column cannot silently change a plan.
"""

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

TAGS = ArrayType(StringType())

# Raw landed records of the upstream puzzle dataset.
FEED = StructType([
    StructField("seq", LongType()),
    StructField("puzzle_id", StringType()),
    StructField("fen", StringType()),
    StructField("moves", StringType()),
    StructField("rating", LongType()),
    StructField("rating_deviation", LongType()),
    StructField("popularity", LongType()),
    StructField("nb_plays", LongType()),
    StructField("themes", TAGS),
    StructField("opening_tags", TAGS),
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
])

# The six record fields the catalogue keeps, plus the arrival sequence number.
FEED_RECORD_COLUMNS = ["seq", "puzzle_id", "fen", "moves", "rating", "themes", "opening_tags"]

# The catalogue as an older database stores it: flat, space-joined text.
STORED_PUZZLES = StructType([
    StructField("puzzle_id", StringType()),
    StructField("fen", StringType()),
    StructField("moves", StringType()),
    StructField("rating", IntegerType()),
    StructField("themes", StringType()),
    StructField("opening_tags", StringType()),
])

STORED_COLUMNS = [f.name for f in STORED_PUZZLES.fields]


def link_schema(tag_col: str) -> StructType:
    """A tag link table: one row per (puzzle_id, tag) with a copied rating."""
    return StructType([
        StructField("puzzle_id", StringType()),
        StructField(tag_col, StringType()),
        StructField("rating", IntegerType()),
    ])


THEME_LINKS = link_schema("theme")
OPENING_LINKS = link_schema("opening")

# The catalogue in token form, as the jobs keep it.
PUZZLES = StructType([
    StructField("puzzle_id", StringType()),
    StructField("fen", StringType()),
    StructField("moves", TAGS),
    StructField("rating", IntegerType()),
    StructField("themes", TAGS),
    StructField("openings", TAGS),
    StructField("seq", LongType()),
])

PUZZLE_COLUMNS = [f.name for f in PUZZLES.fields]

REQUESTS = StructType([
    StructField("request_id", StringType()),
    StructField("theme", StringType()),
    StructField("opening", StringType()),
    StructField("min_rating", IntegerType()),
    StructField("max_rating", IntegerType()),
    StructField("n_puzzles", IntegerType()),
    StructField("requested_at", TimestampType()),
])

SAVED_PICKS = StructType([
    StructField("request_id", StringType()),
    StructField("position", IntegerType()),
    StructField("puzzle_id", StringType()),
    StructField("saved_at", TimestampType()),
])

REJECTS = StructType([
    StructField("seq", LongType()),
    StructField("puzzle_id", StringType()),
    StructField("reason", StringType()),
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
])

SELECTION = StructType([
    StructField("request_id", StringType()),
    StructField("position", IntegerType()),
    StructField("puzzle_id", StringType()),
    StructField("rating", IntegerType()),
    StructField("tier", IntegerType()),
])

FLAG = BooleanType()

TABLES = {
    "puzzle_feed": FEED,
    "stored_puzzles": STORED_PUZZLES,
    "stored_theme_links": THEME_LINKS,
    "stored_opening_links": OPENING_LINKS,
    "requests": REQUESTS,
    "saved_picks": SAVED_PICKS,
}
