"""Profiles of the catalogue: vocabularies, bounds, counts and per-tag
statistics.  All are partial aggregations over one scan; exploded tags are
grouped by tag, and a tag carried by most puzzles still aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.functions.labels import count_label, range_label, thousands
from fianchetto.functions.tokens import distinct_tokens, tokens
from fianchetto.operators.ordering import number_sorted

# Fallback rating bounds of an empty catalogue.
DEFAULT_MIN_RATING = 0
DEFAULT_MAX_RATING = 3000

HISTOGRAM_BAND = 100
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def vocabulary(puzzles: DataFrame, text_col: str) -> DataFrame:
    """Sorted distinct tag tokens of a flat text column, as ``name``."""
    return (puzzles.select(F.explode(tokens(text_col)).alias("name"))
            .distinct().orderBy("name"))


def rating_bounds(puzzles: DataFrame) -> DataFrame:
    """One row: the lowest and highest rating, falling back to 0 and 3000
    when there is none (and to 3000 when the highest is 0)."""
    return puzzles.agg(
        F.coalesce(F.min("rating"), F.lit(DEFAULT_MIN_RATING)).cast("int").alias("min_rating"),
        F.coalesce(F.nullif(F.max("rating"), F.lit(0)), F.lit(DEFAULT_MAX_RATING)).cast("int")
        .alias("max_rating"))


def puzzle_count(puzzles: DataFrame) -> DataFrame:
    return puzzles.agg(F.count(F.lit(1)).alias("total"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and rated rows of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated_rows"))
             .select(F.lit(name).alias("table_name"), "rows", "rated_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_summary(puzzles: DataFrame) -> DataFrame:
    """The landing-page summary row.  Each count is a scalar subquery over
    its own partial aggregation."""
    count = puzzle_count(puzzles).select("total").scalar()
    themes = vocabulary(puzzles, "themes").select(F.count(F.lit(1))).scalar()
    openings = vocabulary(puzzles, "opening_tags").select(F.count(F.lit(1))).scalar()
    bounds = rating_bounds(puzzles)
    return bounds.select(
        count.alias("puzzle_count"),
        count_label(count).alias("puzzle_label"),
        themes.alias("theme_count"),
        openings.alias("opening_count"),
        thousands(openings).alias("opening_label"),
        F.col("min_rating").alias("rating_min"),
        F.col("max_rating").alias("rating_max"),
        range_label(F.col("min_rating"), F.col("max_rating")).alias("rating_label"))


def tag_profile(puzzles: DataFrame, text_col: str, tag: str) -> DataFrame:
    """Per tag: puzzles carrying it, how many are rated, and their rating
    range and mean."""
    exploded = puzzles.select(F.explode(distinct_tokens(text_col)).alias(tag), "rating")
    return exploded.groupBy(tag).agg(
        F.count(F.lit(1)).alias("puzzles"),
        F.count("rating").alias("rated"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"),
        F.avg("rating").alias("avg_rating"))


def theme_opening_matrix(puzzles: DataFrame) -> DataFrame:
    """Per co-occurring (theme, opening) pair: puzzles and rating range.
    Explodes each puzzle's own tag pairs only, never pairs across puzzles."""
    pairs = puzzles.select(F.explode(distinct_tokens("themes")).alias("theme"),
                           distinct_tokens("opening_tags").alias("_o"), "rating") \
        .select("theme", F.explode("_o").alias("opening"), "rating")
    return pairs.groupBy("theme", "opening").agg(
        F.count(F.lit(1)).alias("puzzles"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"))


def rating_histogram(puzzles: DataFrame, band: int = HISTOGRAM_BAND) -> DataFrame:
    rated = puzzles.where(F.col("rating").isNotNull())
    start = (F.floor(F.col("rating") / band) * band).cast("int")
    return rated.groupBy(start.alias("band_start")).agg(F.count(F.lit(1)).alias("puzzles"))


def solution_length_profile(puzzles: DataFrame) -> DataFrame:
    """Per theme ('' for untagged puzzles) and solution length in plies."""
    plies = F.greatest(F.size(tokens("moves")) - F.lit(1), F.lit(0)).cast("int")
    themes = distinct_tokens("themes")
    keyed = puzzles.select(
        F.explode(F.when(F.size(themes) > 0, themes).otherwise(F.array(F.lit("")))).alias("theme"),
        plies.alias("solution_plies"), "rating")
    return keyed.groupBy("theme", "solution_plies").agg(
        F.count(F.lit(1)).alias("puzzles"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"))


def rating_quantiles(puzzles: DataFrame, text_col: str = "themes", tag: str = "theme",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate rating deciles per tag.  ``percentile_approx`` keeps a
    bounded sketch per tag and merges partial sketches, so a tag carried by
    most of the catalogue costs one sketch per task."""
    exploded = puzzles.where(F.col("rating").isNotNull()).select(
        F.explode(distinct_tokens(text_col)).alias(tag), "rating")
    qs = exploded.groupBy(tag).agg(
        F.percentile_approx("rating", DECILES, accuracy).alias("v"))
    return qs.select(tag, F.posexplode("v").alias("i", "rating")).select(
        tag, F.round((F.col("i") + 1) / F.lit(10.0), 1).alias("quantile"), F.col("rating").cast("int"))


def tag_case_conflicts(puzzles: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag spellings that differ only in case, across both tag columns and
    the requests, with the puzzles and requests each group touches."""
    tagged = puzzles.select("puzzle_id", F.array_union(distinct_tokens("themes"),
                                                       distinct_tokens("opening_tags")).alias("_t")) \
        .select("puzzle_id", F.explode("_t").alias("spelling"))
    asked = requests.select("request_id", F.explode(F.array_distinct(F.array(
        "theme", "opening"))).alias("spelling")).where(
        F.col("spelling").isNotNull() & (F.col("spelling") != ""))
    spellings = tagged.select("spelling").unionByName(asked.select("spelling")).distinct() \
        .withColumn("folded", F.lower("spelling"))
    groups = spellings.groupBy("folded").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings"),
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    fold = spellings.join(groups.select("folded"), "folded", "left_semi")
    puzzles_per = tagged.join(fold, "spelling").groupBy("folded").agg(
        F.countDistinct("puzzle_id").alias("catalogue_puzzles"))
    requests_per = asked.join(fold, "spelling").groupBy("folded").agg(
        F.countDistinct("request_id").alias("requests"))
    return (groups.join(puzzles_per, "folded", "left").join(requests_per, "folded", "left")
            .select("folded", "spellings",
                    F.coalesce("catalogue_puzzles", F.lit(0)).cast("bigint").alias("catalogue_puzzles"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def lowest_rated(puzzles: DataFrame, n: int) -> DataFrame:
    """The ``n`` lowest-rated rows, NULL ratings first, ties by id."""
    return puzzles.orderBy(F.col("rating").asc_nulls_first(), "puzzle_id").limit(n)


def theme_courses(puzzles: DataFrame, per_sheet: int = 20) -> DataFrame:
    """For each theme all its rated puzzles on as few sheets of at most
    ``per_sheet`` as will do, dealt out from easy to hard."""
    tagged = puzzles.where(F.col("rating").isNotNull()).select(F.explode(distinct_tokens("themes")).alias("theme"), "rating", "puzzle_id")
    numbered = number_sorted(tagged, ["theme", "rating", "puzzle_id"], "number")
    sheets = numbered.groupBy("theme").agg(
        F.min("number").alias("first"), F.ceil(F.count(F.lit(1)) / per_sheet).alias("sheets"))
    place = F.col("number") - F.col("first")
    return numbered.join(sheets, "theme").select(
        "theme", (place % F.col("sheets") + 1).cast("int").alias("sheet"),
        (F.floor(place / F.col("sheets")) + 1).cast("int").alias("position"), "puzzle_id", "rating")
