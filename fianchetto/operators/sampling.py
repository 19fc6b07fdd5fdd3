"""The deterministic rating-stratified sampler for one request.

For a normalised request (``lo <= hi``, ``1 <= n <= 100``) the range is cut
into ``k`` integer buckets:

    span      = hi - lo
    w         = max(span div min(n, 30), 1)      bucket width
    k         = min(n, 30, span + 1)             bucket count
    bucket(r) = min((r - lo) div w, k - 1)       the last takes the remainder

Tier 0 is the lowest (rating, puzzle_id) match of every non-empty bucket.
Tier 1 tops the sample up with the lowest remaining matches until it holds
``min(n, matches)`` rows.  The sample is not random: for large ``n`` most
rows are the easiest matches of the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 30
MAX_PUZZLES = 100


def bucket_geometry(lo: int, hi: int, n: int, max_buckets: int = MAX_BUCKETS) -> tuple[int, int]:
    """Width and count of the buckets of a normalised request."""
    span = hi - lo
    width = max(span // min(n, max_buckets), 1)
    count = min(n, max_buckets, span + 1)
    return width, count


def bucket_of(score: Column, lo: Column | int, width: Column | int, count: Column | int) -> Column:
    """Bucket index of a rating, as a column expression."""
    lo, width, count = (F.lit(v) if isinstance(v, int) else v for v in (lo, width, count))
    return F.least(F.floor((score - lo) / width).cast("int"), (count - F.lit(1)).cast("int"))


def rating_buckets(matches: DataFrame, lo: int, hi: int, n: int, score: str = "rating") -> DataFrame:
    """Every match with its bucket index."""
    width, count = bucket_geometry(lo, hi, n)
    return matches.withColumn("bucket", bucket_of(F.col(score), lo, width, count))


def bucket_first(bucketed: DataFrame, score: str = "rating") -> DataFrame:
    """The lowest (score, puzzle_id) match of each non-empty bucket, with the
    bucket's match count.  A ``min`` over a struct aggregates partially before
    the shuffle, so a bucket holding most of the catalogue costs no more than
    any other."""
    cols = [c for c in bucketed.columns if c not in (score, "puzzle_id", "bucket")]
    first = bucketed.groupBy("bucket").agg(
        F.min(F.struct(score, "puzzle_id", *cols)).alias("f"),
        F.count(F.lit(1)).alias("bucket_matches"))
    return first.select("bucket", *[F.col(f"f.{c}").alias(c) for c in [score, "puzzle_id", *cols]],
                        "bucket_matches")


def lowest(matches: DataFrame, count: int, score: str = "rating") -> DataFrame:
    """The ``count`` lowest (score, puzzle_id) matches: a distributed top-k."""
    return matches.orderBy(score, "puzzle_id").limit(count)


def fill_excluding(matches: DataFrame, picked: DataFrame, need: int, score: str = "rating") -> DataFrame:
    """The ``need`` lowest matches whose id is not among ``picked``.

    ``picked`` holds at most one row per bucket (30), so broadcasting it is
    safe whatever the size of the catalogue.
    """
    rest = matches.join(F.broadcast(picked.select("puzzle_id")), "puzzle_id", "left_anti")
    return lowest(rest, need, score)


def stratified_sample(matches: DataFrame, lo: int, hi: int, n: int, score: str = "rating") -> DataFrame:
    """The sample of one request, numbered 1.. by (score, puzzle_id).

    Two scans of the matches: one aggregation for the bucket firsts and one
    top-n.  Tier 1 always lies within the ``n`` lowest matches (at most
    ``tier 0`` of them are bucket firsts), so the top-n is enough and no count
    of the matches is needed first.
    """
    bucketed = rating_buckets(matches, lo, hi, n, score)
    cols = bucketed.columns
    tier0 = bucket_first(bucketed, score).select(*cols).withColumn("tier", F.lit(0))
    top = lowest(bucketed, n, score)
    tier1 = top.join(F.broadcast(tier0.select("puzzle_id")), "puzzle_id", "left_anti") \
        .withColumn("tier", F.lit(1))
    picked = tier0.unionByName(tier1).orderBy("tier", score, "puzzle_id").limit(n)
    return picked.withColumn(
        "position", F.row_number().over(Window.orderBy(score, "puzzle_id")).cast("int"))


def shortfall_fill(matches: DataFrame, lo: int, hi: int, n: int, score: str = "rating") -> DataFrame:
    """The top-up step alone: the lowest matches outside the bucket firsts, as
    many as ``n`` minus the number of firsts, numbered ``fill_rank`` 1.."""
    bucketed = rating_buckets(matches, lo, hi, n, score)
    firsts = bucket_first(bucketed, score)
    need = F.lit(n) - firsts.select(F.count(F.lit(1))).scalar()
    fill = fill_excluding(bucketed, firsts, n, score)
    ranked = fill.withColumn("fill_rank", F.row_number().over(Window.orderBy(score, "puzzle_id")).cast("int"))
    return ranked.where(F.col("fill_rank") <= need)
