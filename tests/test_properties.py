"""Properties of the samplers on random small catalogues."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fianchetto.operators import batch_sampling as bs
from fianchetto.operators import sampling, search
from fianchetto.sources import schemas

THEMES = ["fork", "pin", "Fork", "mateInTwo"]
OPENINGS = ["Harbor_Gambit", "Lantern_Defense"]

puzzle = st.tuples(
    st.one_of(st.none(), st.integers(990, 1030)),
    st.lists(st.sampled_from(THEMES), max_size=3),
    st.lists(st.sampled_from(OPENINGS), max_size=2),
)
request = st.tuples(st.sampled_from(["", *THEMES]), st.sampled_from(["", *OPENINGS]),
                    st.integers(985, 1035), st.integers(0, 40), st.integers(1, 40))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def catalogue(spark, rows):
    data = [(f"p{i:03d}", "8/8/8/8/8/8/8/8 w - - 0 1", "e2e4", r, "  ".join(t), "\t".join(o) or None)
            for i, (r, t, o) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.STORED_PUZZLES)


def single(puzzles, theme, opening, lo, hi, n):
    m = search.filter_puzzles(puzzles, theme, opening, lo, hi)
    return sorted((r["rating"], r["puzzle_id"], r["bucket"], r["tier"])
                  for r in sampling.stratified_sample(m, lo, hi, n).collect())


@SETTINGS
@given(rows=st.lists(puzzle, min_size=0, max_size=40), reqs=st.lists(request, min_size=1, max_size=4),
       parts=st.integers(1, 5))
def test_batch_sampler_equals_single_sampler(spark, rows, reqs, parts):
    puzzles = catalogue(spark, rows).repartition(parts)
    params = spark.createDataFrame([(t, o, lo, lo + span, n) for t, o, lo, span, n in reqs],
                                   "theme string, opening string, min_rating int, max_rating int, n_puzzles int") \
        .distinct()
    keyed = bs.keyed_candidates_from_tags(puzzles, params.select(*bs.KEY).distinct())
    got = bs.sample_parameter_sets(keyed, params).collect()
    for t, o, lo, span, n in set(reqs):
        mine = sorted((r["score"], r["puzzle_id"], r["bucket"], r["tier"]) for r in got
                      if (r["theme"], r["opening"], r["min_rating"], r["max_rating"], r["n_puzzles"])
                      == (t, o, lo, lo + span, n))
        assert mine == single(puzzles, t, o, lo, lo + span, n)


@SETTINGS
@given(rows=st.lists(puzzle, min_size=0, max_size=40), req=request)
def test_sample_size_and_bucket_cover(spark, rows, req):
    t, o, lo, span, n = req
    hi = lo + span
    puzzles = catalogue(spark, rows)
    matches = search.filter_puzzles(puzzles, t, o, lo, hi)
    total = matches.count()
    picked = sampling.stratified_sample(matches, lo, hi, n).collect()
    assert len(picked) == min(n, total)
    assert len({r["puzzle_id"] for r in picked}) == len(picked)
    buckets = {r["bucket"] for r in sampling.rating_buckets(matches, lo, hi, n).collect()}
    assert {r["bucket"] for r in picked if r["tier"] == 0} == buckets
    assert [r["position"] for r in sorted(picked, key=lambda r: (r["rating"], r["puzzle_id"]))] == \
        list(range(1, len(picked) + 1))


@SETTINGS
@given(rows=st.lists(puzzle, min_size=0, max_size=40), req=request)
def test_array_and_link_filters_agree_on_a_fresh_catalogue(spark, rows, req):
    from fianchetto.operators import catalog
    t, o, lo, span, _ = req
    hi = lo + span
    puzzles = catalogue(spark, rows)
    empty = spark.createDataFrame([], schemas.THEME_LINKS)
    theme_links = catalog.backfill_link_ratings(catalog.backfill_links(empty, puzzles, "themes", "theme"),
                                                puzzles, "theme")
    opening_links = catalog.backfill_link_ratings(
        catalog.backfill_links(spark.createDataFrame([], schemas.OPENING_LINKS), puzzles, "opening_tags",
                               "opening"), puzzles, "opening")
    by_tags = {r["puzzle_id"] for r in search.filter_puzzles(puzzles, t, o, lo, hi).collect()}
    by_links = {r["puzzle_id"] for r in search.filter_by_links(puzzles, theme_links, opening_links,
                                                               t, o, lo, hi).collect()}
    assert by_tags == by_links
    assert all(r["rating"] is not None for r in search.filter_puzzles(puzzles, t, o, lo, hi)
               .select("rating").collect())
