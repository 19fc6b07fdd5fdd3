"""Selection requests: cleaning them, answering a whole log of them, and
reporting on the answers.

A request names at most one theme and one opening (``''`` or NULL means
any), a rating range and a puzzle count.  Cleaning fills defaults, clamps
the range into the catalogue's rating bounds *then* orders it, and clamps
the count into 1..100 (default 20).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.functions.labels import status_text
from fianchetto.functions.tokens import tokens
from fianchetto.operators import batch_sampling as bs
from fianchetto.operators.sampling import MAX_PUZZLES
from fianchetto.operators.profile import rating_bounds

DEFAULT_PUZZLES = 20
PICK = ["puzzle_id", "rating", "tier", "score"]
SHARED = ["set", "leads"]


def normalize_requests(requests: DataFrame, puzzles: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """One cleaned row per request.  The catalogue's bounds (``bounds``, or
    computed from ``puzzles``) enter the plan as two scalar subqueries,
    computed once and broadcast."""
    bounds = rating_bounds(puzzles) if bounds is None else bounds
    b_lo = bounds.select("min_rating").scalar()
    b_hi = bounds.select("max_rating").scalar()
    lo = F.least(F.greatest(F.coalesce(F.col("min_rating"), b_lo), b_lo), b_hi)
    hi = F.least(F.greatest(F.coalesce(F.col("max_rating"), b_hi), b_lo), b_hi)
    n = F.least(F.greatest(F.coalesce(F.col("n_puzzles"), F.lit(DEFAULT_PUZZLES)), F.lit(1)),
                F.lit(MAX_PUZZLES))
    clamped = requests.select(
        "request_id",
        F.coalesce(F.col("theme"), F.lit("")).alias("theme"),
        F.coalesce(F.col("opening"), F.lit("")).alias("opening"),
        lo.cast("int").alias("_lo"), hi.cast("int").alias("_hi"), n.cast("int").alias("n_puzzles"))
    return clamped.select(
        "request_id", "theme", "opening",
        F.least("_lo", "_hi").alias("min_rating"), F.greatest("_lo", "_hi").alias("max_rating"),
        "n_puzzles")


def parameter_sets(normalized: DataFrame) -> DataFrame:
    """Distinct parameter sets: equal requests are answered once."""
    return normalized.select(*bs.PARAMS).distinct()


def select_for_requests(normalized: DataFrame, keyed_for, score_to_rating: DataFrame | None = None,
                        ladder: tuple[DataFrame, DataFrame] | None = None, shared: bool = False) -> DataFrame:
    """The selection of every request that has one, as one row with a list per
    column: ``puzzle_id``, ``rating``, ``tier`` and ``score`` of its picks.

    ``keyed_for(keys)`` returns the keyed candidates for the requested keys.
    The picks of a parameter set are put in order once, by (rating, puzzle_id),
    then handed to the requests that share it; adaptive execution splits the
    join partition of a parameter set that thousands of requests share.  A
    selection moves as one small row, not as up to 100.  The distinct parameter
    sets are checkpointed into the shared checkpoint folder once; the keyed
    candidates (a fan-out of the catalogue) are never materialised.  Scores are
    the puzzles' ratings unless ``score_to_rating`` gives others.  With ``shared``
    rows also say which ``set`` of equal requests they belong to, and one of
    each ``leads`` it.
    """
    sets = bs.numbered_sets(parameter_sets(normalized))
    samples = bs.sample_numbered_sets(sets, ladder or bs.ladder(keyed_for(sets.select(*bs.KEY).distinct())))
    answers = bs.in_order(samples).withColumn("rating", F.col("score"))
    if score_to_rating is not None:
        picks = answers.select("set", F.explode(F.arrays_zip("puzzle_id", "tier", "score")).alias("pick")).select("set", "pick.*")
        pick = F.struct(F.col("rating").isNull(), "rating", "puzzle_id", "tier", "score")
        answers = picks.join(score_to_rating, "puzzle_id").groupBy("set").agg(F.array_sort(F.collect_list(pick)).alias("picks")).select(
            "set", *[F.col(f"picks.{name}").alias(name) for name in PICK])
    asked = normalized.select("request_id", *bs.PARAMS).join(sets, bs.PARAMS).select("request_id", "set")
    if not shared:
        return asked.join(answers, "set").select("request_id", *PICK)
    asked = asked.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    leaders = asked.groupBy("set").agg(F.min("row").alias("leader"))
    return asked.join(answers.join(leaders, "set"), "set").select("request_id", *PICK, "set", (F.col("row") == F.col("leader")).alias("leads"))


def each_pick(selections: DataFrame) -> DataFrame:
    """One row per request and pick, with its ``position`` from 1, of
    selections that have a row per request."""
    lists = F.arrays_zip(*[name for name in selections.columns if name not in ("request_id", *SHARED)])
    return selections.select("request_id", F.posexplode(lists).alias("before", "pick")).select(
        "request_id", (F.col("before") + 1).cast("int").alias("position"), "pick.*")


def request_selection(requests: DataFrame, puzzles: DataFrame, prepared: "PreparedCatalogue | None" = None,
                      by_request: bool = False, shared: bool = False) -> DataFrame:
    """Every request's selection, judged on the puzzles' own tags.  With
    ``prepared`` the catalogue side is taken from it instead of being built
    for these requests.  With ``by_request`` a selection is one row of lists;
    ``shared`` is that of :func:`select_for_requests`."""
    if prepared is None:
        normalized = normalize_requests(requests, puzzles)
        sel = select_for_requests(normalized, lambda keys: bs.keyed_candidates_from_tags(puzzles, keys), shared=shared)
    else:
        normalized = normalize_requests(requests, puzzles, prepared.bounds)
        sel = select_for_requests(normalized, None, ladder=prepared.ladder, shared=shared)
    sel = sel.select("request_id", "puzzle_id", "rating", "tier", *(SHARED if shared else []))
    return sel if by_request else each_pick(sel)


class PreparedCatalogue:
    """The catalogue side of the sampler built once for every key the
    catalogue can answer, for serving many batches of requests against an
    unchanging catalogue: its rating bounds and the two ladder tables, all
    checkpointed into the shared folder."""

    def __init__(self, puzzles: DataFrame):
        self.bounds = rating_bounds(puzzles).checkpoint(eager=True)
        rungs, lowest = bs.ladder(bs.keyed_candidates_from_tags(puzzles, None))
        self.ladder = rungs.checkpoint(eager=True), lowest.checkpoint(eager=True)


def request_selection_by_links(requests: DataFrame, puzzles: DataFrame, theme_links: DataFrame,
                               opening_links: DataFrame, current: bool = False) -> DataFrame:
    """Every request's selection as the link tables answer it: matched and
    bucketed on the deciding copied rating, returned with the stored one.
    ``current`` says that every link has its puzzle's rating, none if the puzzle
    is unknown: then the copied rating is the stored one."""
    normalized = normalize_requests(requests, puzzles)
    stored = puzzles.select("puzzle_id", "rating")
    sel = select_for_requests(
        normalized,
        lambda keys: bs.keyed_candidates_from_links(puzzles, theme_links, opening_links, keys, current),
        score_to_rating=None if current else stored)
    return each_pick(sel.withColumnRenamed("score", "link_rating"))


def found_by_count(requests: DataFrame, puzzles: DataFrame) -> DataFrame:
    """``request_id, found``: how many puzzles each request's selection has.
    A selection holds all matches up to the number asked for, so counting
    them is enough."""
    asked = normalize_requests(requests, puzzles).select("request_id", "n_puzzles")
    matches = bucket_occupancy(requests, puzzles).groupBy("request_id").agg(F.sum("matches").alias("matches"))
    return asked.join(matches, "request_id").select("request_id", F.least("matches", "n_puzzles").alias("found"))


def found_in(selections: DataFrame) -> DataFrame:
    """``request_id, found`` of selections at hand, one row per request."""
    return selections.select("request_id", F.size("puzzle_id").alias("found"))


def request_status(normalized: DataFrame, found: DataFrame) -> DataFrame:
    """Found against asked for every request, with the status text."""
    joined = normalized.select("request_id", "n_puzzles").join(found, "request_id", "left") \
        .withColumn("found", F.coalesce(F.col("found"), F.lit(0)).cast("bigint"))
    return joined.select("request_id", "n_puzzles", "found",
                         (F.col("found") > 0).alias("has_results"),
                         status_text(F.col("found"), F.col("n_puzzles")).alias("status"))


def bucket_occupancy(requests: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Matches per rating bucket of every request, empty buckets included."""
    normalized = normalize_requests(requests, puzzles)
    params = parameter_sets(normalized)
    keyed = bs.keyed_candidates_from_tags(puzzles, params.select(*bs.KEY).distinct())
    counts = bs.bucket_match_counts(keyed, params)
    return normalized.select("request_id", *bs.PARAMS).join(counts, bs.PARAMS) \
        .select("request_id", "bucket", "matches")


def demand_by_tag(normalized: DataFrame, status: DataFrame) -> DataFrame:
    """Requests, puzzles asked for and shortfalls per requested tag pair."""
    joined = normalized.select("request_id", "theme", "opening", "n_puzzles") \
        .join(status.select("request_id", "found"), "request_id")
    return joined.groupBy("theme", "opening").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("n_puzzles").cast("bigint").alias("asked"),
        F.count(F.when(F.col("found") < F.col("n_puzzles"), 1)).alias("short_requests"),
        F.count(F.when(F.col("found") == 0, 1)).alias("empty_requests"))


def latest_saves(saved: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of each known request's latest save (greatest ``saved_at``),
    copies collapsed.  An aggregate plus a join, so a request saved many
    times never lands in one window partition."""
    known = saved.join(requests.select("request_id"), "request_id", "left_semi")
    latest = known.groupBy("request_id").agg(F.max("saved_at").alias("saved_at"))
    return known.join(latest, ["request_id", "saved_at"]).dropDuplicates(
        ["request_id", "position", "saved_at"])


def saved_selection(requests: DataFrame, saved: DataFrame, puzzles: DataFrame) -> DataFrame:
    """The latest save of each request that has one, restricted to puzzles
    still in the catalogue and renumbered."""
    stored = puzzles.select("puzzle_id", "rating")
    kept = latest_saves(saved, requests).join(stored, "puzzle_id")
    renum = kept.withColumn("position", F.row_number().over(
        Window.partitionBy("request_id").orderBy("position", "puzzle_id")).cast("int"))
    return renum.select("request_id", "position", "puzzle_id", "rating", F.lit("saved").alias("source"))


def without_save(fresh: DataFrame, saved_sel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that take a fresh selection, with their ``set``, and the
    selection of each set, from ``shared`` rows. Lists move once per set."""
    return (fresh.select("request_id", "set").join(saved_sel.select("request_id").distinct(), "request_id", "left_anti"),
            fresh.where("leads").select("set", "puzzle_id", "rating"))


def export_selection(requests: DataFrame, saved: DataFrame, puzzles: DataFrame,
                     fresh: DataFrame) -> DataFrame:
    """The selection each request exports: its saved one if there is one, else
    its row of ``fresh``, which has ``shared`` rows."""
    saved_sel = saved_selection(requests, saved, puzzles)
    asked, lists = without_save(fresh, saved_sel)
    fresh_sel = each_pick(asked.join(lists, "set")).select("request_id", "position", "puzzle_id", "rating", F.lit("fresh").alias("source"))
    return saved_sel.unionByName(fresh_sel)


def fits(theme: Column, opening: Column, lo: Column, hi: Column) -> Column:
    """Whether a flat stored puzzle row matches request parameters given as
    columns."""
    return (F.col("rating").isNotNull() & F.col("rating").between(lo, hi)
            & ((theme == "") | F.array_contains(tokens("themes"), theme))
            & ((opening == "") | F.array_contains(tokens("opening_tags"), opening)))


def saved_pick_staleness(requests: DataFrame, saved: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Picks of each request's latest save that no longer fit it."""
    normalized = normalize_requests(requests, puzzles)
    picks = latest_saves(saved, requests).select("request_id", "position", "puzzle_id")
    withp = (picks.join(normalized, "request_id")
             .join(puzzles.withColumn("_known", F.lit(True)), "puzzle_id", "left"))
    problem = (F.when(F.col("_known").isNull(), F.lit("missing"))
               .when(~fits(F.col("theme"), F.col("opening"), F.col("min_rating"), F.col("max_rating")),
                     F.lit("out_of_filter")))
    return withp.select("request_id", "position", "puzzle_id", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def selection_changes(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How two selections of the same requests differ, wherever the puzzles
    stand in them; one row per request, as the selections have."""
    def side(selections, ids, rated):
        pick = F.transform(F.arrays_zip("puzzle_id", "rating"), lambda p: F.concat_ws(" ", p["rating"], p["puzzle_id"]))
        return selections.select("request_id", F.col("puzzle_id").alias(ids), pick.alias(rated))

    none = F.array().cast("array<string>")
    both = (requests.select("request_id").join(side(before, "old", "old_rated"), "request_id", "left")
            .join(side(after, "new", "new_rated"), "request_id", "left")
            .select("request_id", *[F.coalesce(name, none).alias(name) for name in ("old", "new", "old_rated", "new_rated")])
            .withColumn("kept", F.size(F.array_intersect("old", "new"))))
    counts = {"found_before": F.size("old"), "found_after": F.size("new"), "kept": F.col("kept"),
              "dropped": F.size("old") - F.col("kept"), "added": F.size("new") - F.col("kept"),
              "rerated": F.col("kept") - F.size(F.array_intersect("old_rated", "new_rated"))}
    return both.select("request_id", *[count.cast("bigint").alias(name) for name, count in counts.items()])


def puzzle_exposure(requests: DataFrame, puzzles: DataFrame, selection: DataFrame) -> DataFrame:
    """How often each puzzle is in a request's selection, for how many
    different parameter sets, and when it was last asked for.

    A popular parameter set is counted once with its number of requests before
    it meets its picks, so its requests do not multiply the rows."""
    asked = normalize_requests(requests, puzzles).join(requests.select("request_id", "requested_at"), "request_id")
    sets = asked.groupBy(*bs.PARAMS).agg(F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last"), F.min("request_id").alias("request_id"))
    served = selection.join(sets, "request_id").select(F.explode("puzzle_id").alias("puzzle_id"), "requests", "last").groupBy("puzzle_id").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("parameter_sets"), F.max("last").alias("last_requested_at"))
    return puzzles.select("puzzle_id", "rating").join(served, "puzzle_id", "left").select(
        "puzzle_id", "rating", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("parameter_sets", F.lit(0)).alias("parameter_sets"), "last_requested_at")


def uncovered_buckets(requests: DataFrame, puzzles: DataFrame) -> DataFrame:
    """Rating buckets without any match, for each distinct parameter set, with
    the number of requests that have it."""
    normalized = normalize_requests(requests, puzzles)
    sets = bs.with_geometry(normalized.groupBy(*bs.PARAMS).agg(F.count(F.lit(1)).alias("requests")))
    keyed = bs.keyed_candidates_from_tags(puzzles, sets.select(*bs.KEY).distinct())
    low = F.col("min_rating") + F.col("bucket") * F.col("w")
    return (bs.bucket_match_counts(keyed, sets.select(*bs.PARAMS)).where(F.col("matches") == 0).join(sets, bs.PARAMS)
            .select(*bs.PARAMS, "requests", "bucket", low.alias("bucket_min"),
                    F.when(F.col("bucket") == F.col("k") - 1, F.col("max_rating")).otherwise(low + F.col("w") - 1).alias("bucket_max")))


def widenings(requests: DataFrame, puzzles: DataFrame) -> DataFrame:
    """The least widening of the rating range that fills each request which
    finds too few puzzles; NULL if no range does.

    Only parameter sets that fall short are looked at. They meet the number of
    puzzles per tag key and rating, so a set has as many rows as there are
    distinct ratings, however large the catalogue is.
    """
    bounds = rating_bounds(puzzles)
    normalized = normalize_requests(requests, puzzles, bounds)
    params = parameter_sets(normalized)
    keyed = bs.keyed_candidates_from_tags(puzzles, params.select(*bs.KEY).distinct())
    short = (bs.bucket_match_counts(keyed, params).groupBy(*bs.PARAMS).agg(F.sum("matches").alias("found"))
             .where(F.col("found") < F.col("n_puzzles")))
    far = F.greatest(F.col("min_rating") - F.col("score"), F.col("score") - F.col("max_rating"), F.lit(0))
    rings = short.join(bs.rating_counts(keyed), bs.KEY, "left").groupBy(*bs.PARAMS, "found", far.alias("far")).agg(F.sum("cnt").alias("cnt"))
    inside = F.sum("cnt").over(Window.partitionBy(*bs.PARAMS).orderBy("far"))
    widened = rings.withColumn("inside", inside).groupBy(*bs.PARAMS, "found").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("available"), F.min(F.when(F.col("inside") >= F.col("n_puzzles"), F.col("far"))).alias("widen_by"))
    low, high = bounds.select("min_rating").scalar(), bounds.select("max_rating").scalar()
    by = F.col("widen_by")
    return normalized.join(widened, bs.PARAMS).select(
        "request_id", "found", "available", by.cast("int").alias("widen_by"),
        F.when(by.isNotNull(), F.greatest(F.col("min_rating") - by, low)).cast("int").alias("new_min_rating"),
        F.when(by.isNotNull(), F.least(F.col("max_rating") + by, high)).cast("int").alias("new_max_rating"))
