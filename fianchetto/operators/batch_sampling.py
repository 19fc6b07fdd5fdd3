"""The stratified sampler for a whole table of requests at once.

Running the single-request plan once per request would cost one job per
request.  Here every distinct parameter set is answered by one plan made of
equi-joins, partial aggregations and windows whose partitions are bounded by
the rating domain or by the sample size, never by the catalogue:

1. *Keyed candidates.*  Each puzzle is exploded to the (theme, opening) keys
   it can answer, ``''`` standing for "any", and kept only for keys that
   some request asks for.
2. *Rating ladder.*  Per key, one row with its distinct ratings in order, the
   number of candidates of each and of those rated lower.  Per key and rating,
   the 100 lowest ids (a sample never takes more than 100 rows of one rating).
3. *Picks per rating.*  A parameter set meets its key's ladder row and walks
   it once.  The lowest rating of each bucket gives the bucket's pick, and the
   top-up takes what the lowest ratings of the range have left.  So a sample is
   a short list of ratings with the number of ids it takes from each.
4. *Resolve.*  These ratings are joined to the lowest ids on (key, rating).

Everything per parameter set is bounded by ``n <= 100`` picks.

Counts per bucket come from probes instead: each parameter set probes its key
at the start of every bucket and just past ``hi``.  A probe at ``x`` returns
``below(x)``, the candidates rated under ``x``.  Probes and ratings are merged in
one window per key, which holds at most two rows per distinct rating value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.functions.tokens import distinct_tokens, with_wildcard
from fianchetto.operators.sampling import MAX_BUCKETS, MAX_PUZZLES

PARAMS = ["theme", "opening", "min_rating", "max_rating", "n_puzzles"]
KEY = ["theme", "opening"]


def with_geometry(params: DataFrame) -> DataFrame:
    """Bucket width ``w`` and count ``k`` of every normalised parameter set."""
    span = F.col("max_rating") - F.col("min_rating")
    cap = F.least(F.col("n_puzzles"), F.lit(MAX_BUCKETS))
    return (params
            .withColumn("w", F.greatest(F.floor(span / cap).cast("int"), F.lit(1)))
            .withColumn("k", F.least(cap, span + F.lit(1)).cast("int")))


def keyed_candidates_from_tags(puzzles: DataFrame, keys: DataFrame | None) -> DataFrame:
    """(theme, opening, score, puzzle_id) rows of flat stored puzzles for the
    requested keys (every key the catalogue can answer when ``keys`` is
    None), from the puzzles' own tags.  The theme side is pruned to
    requested themes before the opening side is exploded."""
    rated = puzzles.where(F.col("rating").isNotNull()).select(
        "puzzle_id", F.col("rating").alias("score"),
        with_wildcard(distinct_tokens("themes")).alias("_t"),
        with_wildcard(distinct_tokens("opening_tags")).alias("_o"))
    by_theme = rated.select("puzzle_id", "score", F.explode("_t").alias("theme"), "_o")
    if keys is not None:
        by_theme = by_theme.join(keys.select("theme").distinct(), "theme", "left_semi")
    both = by_theme.select("puzzle_id", "score", "theme", F.explode("_o").alias("opening"))
    return both if keys is None else both.join(keys, KEY, "left_semi")


def keyed_candidates_from_links(puzzles: DataFrame, theme_links: DataFrame, opening_links: DataFrame,
                                keys: DataFrame, current: bool = False) -> DataFrame:
    """The same rows as the link tables answer them.  The score is the
    deciding copied rating: the theme link's when a theme is asked for, else
    the opening link's, else the puzzle's own rating.  In ``current`` link tables
    only links of known puzzles have a rating, so these are not looked up."""
    def known(links):
        return links if current else links.join(puzzles.select("puzzle_id"), "puzzle_id", "left_semi")

    theme_keys = keys.where(F.col("theme") != "")
    opening_only = keys.where((F.col("theme") == "") & (F.col("opening") != ""))
    tl = (known(theme_links.where(F.col("rating").isNotNull())
                .join(theme_keys.select("theme").distinct(), "theme", "left_semi"))
          .select("puzzle_id", "theme", F.col("rating").alias("score")))
    ol = opening_links.join(keys.select("opening").where(F.col("opening") != "").distinct(),
                            "opening", "left_semi")
    theme_only = tl.withColumn("opening", F.lit(""))
    theme_opening = tl.join(ol.select("puzzle_id", "opening"), "puzzle_id")
    opening_keyed = (known(ol.where(F.col("rating").isNotNull()))
                     .select("puzzle_id", F.lit("").alias("theme"), "opening",
                             F.col("rating").alias("score")))
    plain = puzzles.where(F.col("rating").isNotNull()).select(
        "puzzle_id", F.lit("").alias("theme"), F.lit("").alias("opening"), F.col("rating").alias("score"))
    cols = ["puzzle_id", "score", "theme", "opening"]
    allk = (theme_only.select(*cols).unionByName(theme_opening.select(*cols))
            .unionByName(opening_keyed.join(opening_only, KEY, "left_semi").select(*cols))
            .unionByName(plain.select(*cols)))
    return allk.join(keys, KEY, "left_semi")


def _probes(geo: DataFrame) -> DataFrame:
    """One probe per bucket start (``i`` = 0..k-1) and one past ``hi`` (``i`` = k)."""
    i = F.explode(F.sequence(F.lit(0), F.col("k"))).alias("i")
    probes = geo.select(*PARAMS, "w", "k", i)
    x = F.when(F.col("i") == F.col("k"), F.col("max_rating") + F.lit(1)) \
        .otherwise(F.col("min_rating") + F.col("i") * F.col("w"))
    return probes.withColumn("x", x.cast("int"))


def rating_counts(keyed: DataFrame) -> DataFrame:
    """Candidates per (key, score): a partial aggregation, one row per key
    and distinct rating."""
    return keyed.groupBy(*KEY, "score").agg(F.count(F.lit(1)).alias("cnt"))


def lowest_per_rating(keyed: DataFrame) -> DataFrame:
    """The 100 lowest ids of every (key, score), ranked.  The window limit is
    applied before and after the shuffle, so a rating shared by most of the
    catalogue still moves at most 100 rows per map task."""
    rn = F.row_number().over(Window.partitionBy(*KEY, "score").orderBy("puzzle_id"))
    return keyed.withColumn("rn", rn).where(F.col("rn") <= F.lit(MAX_PUZZLES))


def ladder(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every sample is taken from: per key its ratings in order as
    ``rungs``, each with its candidates and those ``below`` it, and per key and
    rating the lowest ``ids``. The catalogue is scanned once for each; its
    fan-out to keys is never kept."""
    below = F.coalesce(F.sum("cnt").over(Window.partitionBy(*KEY).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rung = F.struct(F.col("score").cast("int").alias("score"), "below", "cnt")
    # The ratings of a key are distinct, so a set holds them all.
    rungs = rating_counts(keyed).withColumn("below", below).groupBy(*KEY).agg(F.array_sort(F.collect_set(rung)).alias("rungs"))
    lowest = lowest_per_rating(keyed).groupBy(*KEY, "score").agg(F.array_sort(F.collect_list("puzzle_id")).alias("ids"))
    return rungs, lowest


def _lookups(counts: DataFrame, probes: DataFrame) -> DataFrame:
    points = probes.select(*KEY, F.col("x").alias("score")).distinct()
    merged = (counts.select(*KEY, "score", "cnt", F.lit(1).alias("kind"))
              .unionByName(points.select(*KEY, "score", F.lit(None).cast("bigint").alias("cnt"),
                                         F.lit(0).alias("kind"))))
    down = Window.partitionBy(*KEY).orderBy(F.desc("score"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("cnt").over(Window.partitionBy(*KEY)), F.lit(0))
    below = total - F.coalesce(F.sum("cnt").over(down), F.lit(0))
    return merged.select(*KEY, "score", "kind", below.alias("below")).where(F.col("kind") == 0).select(
        *KEY, F.col("score").alias("x"), "below")


def numbered_sets(params: DataFrame) -> DataFrame:
    """Parameter sets with a number ``set``, checkpointed so that it stays.
    Picks carry the number instead of five columns. Sets of one key stand
    together; those of a popular key are in several parts, named by ``part``."""
    return (params.repartitionByRange(*PARAMS)
            .withColumns({"set": F.monotonically_increasing_id(), "part": F.spark_partition_id()}).checkpoint(eager=True))


def picked_ratings(climbing: DataFrame) -> DataFrame:
    """Per parameter set, the ratings it takes puzzles from: how many it takes
    (``take``), and whether the ``first`` of them is the pick of a bucket. The
    sets come with their geometry and the ``rungs`` of their key."""
    def bucket(score):
        return f"least(({score} - min_rating) div w, k - 1)"

    kept = [column for column in climbing.columns if column != "rungs"]
    inside = climbing.select(*kept, F.expr("filter(rungs, r -> r.score between min_rating and max_rating)").alias("inside"))
    marked = inside.select(*kept, F.expr(f"""transform(inside, (r, i) -> struct(
        r.score, r.below - inside[0].below as below, r.cnt,
        i = 0 or {bucket('r.score')} <> {bucket('get(inside, i - 1).score')} as first))""").alias("marked"))
    # With few matches all are taken; else the n lowest places, less the buckets' picks among them, fill the sample.
    firsts = marked.select(*kept, "marked", F.expr("transform(filter(marked, r -> r.first), r -> r.score)").alias("firsts"),
                           F.expr("least(n_puzzles, coalesce(get(marked, size(marked) - 1).below + get(marked, size(marked) - 1).cnt, 0))").alias("total"))
    taken = F.expr("""filter(transform(marked, r -> struct(r.score, r.first, int(r.first) + if(r.below < total,
        greatest(least(total - size(firsts) - r.below + size(filter(firsts, score -> score < r.score)), r.cnt - int(r.first)), 0), 0) as take)),
        r -> r.take > 0)""")
    return firsts.select(*kept, F.explode(taken).alias("taken")).select("set", *KEY, "taken.*")


def sample_numbered_sets(sets: DataFrame, tables: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``set, score, ids, first`` of :func:`numbered_sets`, from the result of
    :func:`ladder`: the puzzles that a sample takes from one rating, in order,
    and whether the first of them is the pick of a bucket."""
    rungs, lowest = tables
    part = [*KEY, "part"]
    climbing = with_geometry(sets).join(rungs.join(sets.select(*part).distinct(), KEY), part)
    return picked_ratings(climbing).join(lowest, [*KEY, "score"]).select(
        "set", "score", F.slice("ids", F.lit(1), F.col("take").cast("int")).alias("ids"), "first")


def _tier(first: Column, place: Column) -> Column:
    """0 for the pick of a bucket, 1 for the top-up."""
    return F.when(first & (place == 0), 0).otherwise(1)


def in_order(samples: DataFrame) -> DataFrame:
    """One row per set of :func:`sample_numbered_sets`, with a list per column:
    ``puzzle_id``, ``score`` and ``tier`` of its picks by score and id."""
    def of_each(value):
        return F.flatten(F.transform("parts", value))

    parts = F.array_sort(F.collect_list(F.struct("score", "ids", "first")))
    return samples.groupBy("set").agg(parts.alias("parts")).select(
        "set", of_each(lambda p: p["ids"]).alias("puzzle_id"),
        of_each(lambda p: F.transform(p["ids"], lambda _: p["score"].cast("int"))).alias("score"),
        of_each(lambda p: F.transform(p["ids"], lambda _, i: _tier(p["first"], i))).alias("tier"))


def sample_parameter_sets(keyed: DataFrame, params: DataFrame) -> DataFrame:
    """Selections of distinct normalised parameter sets.

    ``keyed`` holds (theme, opening, score, puzzle_id) candidates and
    ``params`` the distinct (theme, opening, min_rating, max_rating,
    n_puzzles) sets.  Returns one row per (parameter set, pick) with the
    pick's ``puzzle_id``, ``score``, ``bucket`` and ``tier``.
    """
    sets = numbered_sets(params)
    picks = sample_numbered_sets(sets, ladder(keyed)).select("set", "score", "first", F.posexplode("ids").alias("place", "puzzle_id")).select(
        "set", "score", "puzzle_id", _tier(F.col("first"), F.col("place")).alias("tier"))
    bucket = F.least(F.floor((F.col("score") - F.col("min_rating")) / F.col("w")).cast("int"),
                     F.col("k") - F.lit(1))
    return picks.join(with_geometry(sets), "set").select(*PARAMS, "puzzle_id", "score", bucket.alias("bucket"), "tier")


def bucket_spans(counts: DataFrame, params: DataFrame) -> DataFrame:
    """Per parameter set and bucket 0..k-1, its number of candidates, zero for
    an empty bucket, and how many of the key's candidates come ``below`` it."""
    probes = _probes(with_geometry(params))
    probed = probes.join(_lookups(counts, probes), [*KEY, "x"], "left").withColumn("below", F.coalesce("below", F.lit(0)))
    nxt = F.lead("below").over(Window.partitionBy(*PARAMS).orderBy("i"))
    return (probed.withColumn("upper", nxt)
            .where(F.col("i") < F.col("k"))
            .select(*PARAMS, F.col("i").cast("int").alias("bucket"), "below",
                    (F.col("upper") - F.col("below")).cast("bigint").alias("matches")))


def bucket_match_counts(keyed: DataFrame, params: DataFrame) -> DataFrame:
    """The buckets of every parameter set with their number of candidates."""
    return bucket_spans(rating_counts(keyed), params).drop("below")


def numbered_candidates(keyed: DataFrame) -> DataFrame:
    """Every candidate with its position ``pos`` in its key, by rating and id.

    Ids of one rating are ranked apart by their first character, and counts
    give where each of these groups starts, so that a rating which most of the
    catalogue shares is ranked in many tasks."""
    group = [*KEY, "score", "initial"]
    keyed = keyed.withColumn("initial", F.substring("puzzle_id", 1, 1))
    earlier = Window.partitionBy(*KEY).orderBy("score", "initial").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("puzzle_id"))
    return keyed.withColumn("rank", rank).join(starts, group).select(*KEY, "score", "puzzle_id", (F.col("start") + F.col("rank")).alias("pos"))
