"""Hand-worked cases built from small rows: bucket edges, ties, shortfalls,
conflict rules, tokenising, special moves, clamping and labels."""

import pytest
from pyspark.sql import functions as F

from fianchetto.functions import labels
from fianchetto.operators import batch_sampling as bs
from fianchetto.operators import catalog, profile, records, requests, sampling
from fianchetto.sources import schemas

SAMPLER_PUZZLES = [("a", 1000), ("b", 1000), ("c", 1010), ("d", 1099), ("e", 1100), ("f", 1250),
                   ("g", 1399), ("h", 1400)]

SAMPLER_CASES = [
    (1000, 1400, 1, "a"),
    (1000, 1400, 2, "a f"),
    (1000, 1400, 4, "a e f g"),
    (1000, 1400, 5, "a b d f g"),
    (1000, 1400, 100, "a b c d e f g h"),
    (1000, 1002, 5, "a b"),
    (1000, 1000, 1, "a"),
    (1300, 1350, 3, ""),
]


def flat(spark, rows):
    return spark.createDataFrame(
        [(pid, "8/8/8/8/8/8/8/8 w - - 0 1", "", r, "t", None) for pid, r in rows], schemas.STORED_PUZZLES)


@pytest.mark.parametrize("lo,hi,n,expected", SAMPLER_CASES)
def test_single_sampler(spark, lo, hi, n, expected):
    m = flat(spark, SAMPLER_PUZZLES).where(F.col("rating").between(lo, hi))
    got = sampling.stratified_sample(m, lo, hi, n).orderBy("position").select("puzzle_id").collect()
    assert " ".join(r[0] for r in got) == expected


def test_batch_sampler_equals_single_sampler(spark):
    puzzles = flat(spark, SAMPLER_PUZZLES)
    params = spark.createDataFrame([("t", "", lo, hi, n) for lo, hi, n, _ in SAMPLER_CASES],
                                   "theme string, opening string, min_rating int, max_rating int, n_puzzles int")
    keyed = bs.keyed_candidates_from_tags(puzzles, params.select(*bs.KEY).distinct())
    got = bs.sample_parameter_sets(keyed, params).collect()
    for lo, hi, n, expected in SAMPLER_CASES:
        picks = sorted((r["score"], r["puzzle_id"]) for r in got
                       if (r["min_rating"], r["max_rating"], r["n_puzzles"]) == (lo, hi, n))
        assert " ".join(p for _, p in picks) == expected


def test_batch_sampler_collects_bucket_picks_once(spark):
    params = spark.createDataFrame([("t", "", 1000, 1400, 5)], "theme string, opening string, min_rating int, max_rating int, n_puzzles int")
    keyed = bs.keyed_candidates_from_tags(flat(spark, SAMPLER_PUZZLES), params.select(*bs.KEY).distinct())
    plan = bs.sample_parameter_sets(keyed, params)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1


def test_a_sample_takes_many_puzzles_of_one_rating_as_one_row(spark):
    puzzles = flat(spark, [(f"p{i:02d}", 1000) for i in range(50)] + [("q", 1300)])
    sets = bs.numbered_sets(spark.createDataFrame([("t", "", 1000, 1400, 40)], "theme string, opening string, min_rating int, max_rating int, n_puzzles int"))
    rows = bs.sample_numbered_sets(sets, bs.ladder(bs.keyed_candidates_from_tags(puzzles, sets.select(*bs.KEY)))).collect()
    assert sorted((row["score"], len(row["ids"]), row["first"]) for row in rows) == [(1000, 39, True), (1300, 1, True)]


def test_bucket_geometry_last_bucket_takes_the_remainder():
    assert sampling.bucket_geometry(1000, 1059, 30) == (1, 30)
    assert sampling.bucket_geometry(1000, 1400, 100) == (13, 30)
    assert sampling.bucket_geometry(1000, 1002, 5) == (1, 3)


def test_shortfall_status_texts(spark):
    df = spark.createDataFrame([(0, 5), (8, 100), (20, 20)], "found int, n int")
    got = [r[0] for r in df.select(labels.status_text(F.col("found"), F.col("n"))).collect()]
    assert got == ["No puzzles found for these filters", "8 of 100 puzzles found", "20 puzzles selected"]


SEEDS = [
    ("rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1", "e2e4 e7e5 g1f3 b8c6",
     "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR", "Black", "1... e7e5 2. g1f3 b8c6"),
    ("r1bqkbnr/pppp1ppp/2n5/4p2Q/2B1P3/8/PPPP1PPP/RNB1K1NR b KQkq - 3 3", "g8f6 h5f7",
     "r1bqkb1r/pppp1ppp/2n2n2/4p2Q/2B1P3/8/PPPP1PPP/RNB1K1NR", "White", "4. h5f7"),
    ("r3k2r/8/8/8/8/8/8/R3K2R w KQkq - 0 20", "e1g1 e8c8", "r3k2r/8/8/8/8/8/8/R4RK1", "Black", "20... e8c8"),
    ("r3k2r/8/8/8/8/8/8/R4RK1 b kq - 1 20", "e8c8 a1a8 c8b7 a8d8", "2kr3r/8/8/8/8/8/8/R4RK1", "White",
     "21. a1a8 c8b7 22. a8d8"),
    ("4k3/8/8/3pP3/8/8/8/4K3 w - d6 0 30", "e5d6 e8d7", "4k3/8/3P4/8/8/8/8/4K3", "Black", "30... e8d7"),
    ("4k3/8/8/8/8/8/1p2K3/R7 b - - 0 50", "b2a1q e2d3", "4k3/8/8/8/8/8/4K3/q7", "White", "51. e2d3"),
    ("4k3/8/8/8/8/8/4P3/4K3 w - - 0 60", "e2e3", "4k3/8/8/8/8/4P3/8/4K3", "Black", "-"),
    ("4k3/8/8/8/8/8/4P3/4K3 w - - 0 60", "", "4k3/8/8/8/8/8/4P3/4K3", "White", "-"),
]


def seed_puzzles(spark):
    return spark.createDataFrame([(f"s{i}", fen, moves, 1000 + i, "t", None)
                                  for i, (fen, moves, *_rest) in enumerate(SEEDS)], schemas.STORED_PUZZLES)


def test_solution_lines_and_side_to_move(spark):
    df = seed_puzzles(spark)
    sel = df.select("puzzle_id", F.lit("r").alias("request_id"),
                    F.regexp_extract("puzzle_id", r"(\d)", 1).cast("int").alias("position"), "rating")
    sel = sel.withColumn("position", F.col("position") + 1)
    norm = spark.createDataFrame([("r", "", "", 1000, 1400, 20)],
                                 "request_id string, theme string, opening string, min_rating int, "
                                 "max_rating int, n_puzzles int")
    from fianchetto.operators import sheets
    got = {r["puzzle_id"]: (r["side_to_move"], r["solution"], r["summary"])
           for r in sheets.answer_key_rows(sel, norm, df).collect()}
    for i, s in enumerate(SEEDS):
        assert got[f"s{i}"][:2] == (f"{s[3]} to move", s[4])
    assert got["s0"][2] == "All themes  |  All openings  |  Rating 1000 - 1400"


def feed_rows(spark, rows):
    full = [(seq, pid, "8/8/8/8/8/8/8/8 w - - 0 1", "e2e4", rating, None, None, None, themes, None,
             "f.parquet", None) for seq, pid, rating, themes in rows]
    return spark.createDataFrame(full, schemas.FEED)


def test_conflict_rules_last_puzzle_first_link(spark):
    feed = feed_rows(spark, [(1, "p1", 1000, ["fork pin"]), (2, "p1", 1200, ["fork", "mate"])])
    recs = records.normalize_valid(feed)
    empty = spark.createDataFrame([], schemas.PUZZLES)
    puzzles = catalog.upsert_puzzles(empty, recs).collect()
    assert [(r["rating"], r["themes"]) for r in puzzles] == [(1200, ["fork", "mate"])]
    links = spark.createDataFrame([], "puzzle_id string, theme string, rating int, seq bigint")
    got = {r["theme"]: r["rating"] for r in catalog.insert_new_links(links, recs, "themes", "theme").collect()}
    assert got == {"fork": 1000, "pin": 1000, "mate": 1200}
    again = catalog.insert_new_links(catalog.insert_new_links(links, recs, "themes", "theme"), recs,
                                     "themes", "theme")
    assert {r["theme"]: r["rating"] for r in again.collect()} == got


def test_rating_backfill_and_tag_backfill(spark):
    links = spark.createDataFrame([("p1", "fork", 1000), ("p1", "pin", 1000), ("p1", "mate", 1200),
                                   ("zz", "fork", 5)], schemas.THEME_LINKS)
    puzzles = spark.createDataFrame([("p1", "", "", 1200, "fork mate", None)], schemas.STORED_PUZZLES)
    got = {(r[0], r[1]): r[2] for r in catalog.backfill_link_ratings(links, puzzles, "theme").collect()}
    assert got == {("p1", "fork"): 1200, ("p1", "pin"): 1200, ("p1", "mate"): 1200, ("zz", "fork"): None}
    empty = spark.createDataFrame([], schemas.THEME_LINKS)
    filled = catalog.backfill_links(empty, puzzles, "themes", "theme")
    assert sorted(tuple(r) for r in filled.collect()) == [("p1", "fork", None), ("p1", "mate", None)]
    assert sorted(tuple(r) for r in catalog.backfill_links(filled, puzzles, "themes", "theme").collect()) \
        == sorted(tuple(r) for r in filled.collect())


@pytest.mark.parametrize("tags,expected", [
    (None, []), ([], []), (["   "], []), ([""], []),
    (["fork", "pin"], ["fork", "pin"]), (["fork pin"], ["fork", "pin"]), (["fork\tpin"], ["fork", "pin"]),
    (["fork fork"], ["fork"]), (["mate Mate mateIn2"], ["mate", "Mate", "mateIn2"]),
])
def test_tag_tokens(spark, tags, expected):
    feed = feed_rows(spark, [(1, "p", 1000, tags)])
    assert records.feed_normalize(feed).first()["themes"] == expected


@pytest.mark.parametrize("given,expected", [
    ((None, None, None), (1000, 1400, 20)),
    ((0, 9999, 500), (1000, 1400, 100)),
    ((1300, 1100, 0), (1100, 1300, 1)),
    ((2000, 3000, 5), (1400, 1400, 5)),
])
def test_request_clamping(spark, given, expected):
    puzzles = flat(spark, [("a", 1000), ("b", 1400)])
    req = spark.createDataFrame([("r", None, None, *given, None)], schemas.REQUESTS)
    row = requests.normalize_requests(req, puzzles).first()
    assert (row["min_rating"], row["max_rating"], row["n_puzzles"]) == expected
    assert (row["theme"], row["opening"]) == ("", "")


def test_bounds_fallbacks(spark):
    empty = spark.createDataFrame([], schemas.STORED_PUZZLES)
    zero = flat(spark, [("a", 0)])
    assert tuple(profile.rating_bounds(empty).first()) == (0, 3000)
    assert tuple(profile.rating_bounds(zero).first()) == (0, 3000)


def test_count_labels(spark):
    df = spark.createDataFrame([(999,), (1999,), (4000000,)], "n bigint")
    assert [r[0] for r in df.select(labels.count_label(F.col("n"))).collect()] == ["999", "1K+", "4000K+"]
    assert df.select(labels.thousands(F.col("n"))).collect()[2][0] == "4,000,000"


@pytest.mark.parametrize("moves_type,moves,themes_type,themes", [
    ("string", " e2e4\te7e5  g1f3 ", "array<string>", ["fork pin", "fork"]),
    ("array<string>", ["e2e4", "e7e5 g1f3"], "string", "fork  pin fork"),
    ("string", None, "string", None),
])
def test_records_arrive_as_text_lists_or_null(spark, moves_type, moves, themes_type, themes):
    schema = (f"seq bigint, puzzle_id string, fen string, moves {moves_type}, rating bigint, "
              f"themes {themes_type}, opening_tags {themes_type}")
    df = spark.createDataFrame([(1, "p", None, moves, 1500, themes, themes)], schema)
    row = records.feed_normalize(df).first()
    want_moves = [] if moves is None else ["e2e4", "e7e5", "g1f3"]
    want_tags = [] if themes is None else ["fork", "pin"]
    assert (row["fen"], row["moves"], row["themes"], row["openings"]) == ("", want_moves, want_tags, want_tags)


LEGALITY = [
    # Position, moves, first illegal ply (None when every move is legal).
    ("rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1", "e2e4 e7e5 g1f3 b8c6", None),
    ("r3k2r/8/8/8/8/8/8/R3K2R w KQkq - 0 20", "e1g1 e8c8", None),
    ("4k3/8/8/3pP3/8/8/8/4K3 w - d6 0 30", "e5d6 e8d7", None),
    ("4k3/8/8/8/8/8/1p2K3/R7 b - - 0 50", "b2a1q e2d3", None),
    ("4k3/8/8/8/8/8/4P3/4K3 w - - 0 60", "e2e5", 0),
    ("R3k3/8/8/8/8/8/8/R3K3 w - - 0 1", "a1a7 e8f8", 1),
    ("r3k2r/8/8/8/8/8/8/R3K2R w Qkq - 0 20", "e1g1", 0),
    ("r3k2r/8/8/8/2b5/8/8/R3K2R w KQkq - 0 20", "e1g1", 0),
    ("4k3/8/8/8/8/8/4P3/4K3 b - - 0 60", "e2e3", 0),
    ("4k3/8/8/8/8/8/8/R3K3 w - - 0 1", "a1h8", 0),
]


def test_move_legality(spark):
    from fianchetto.operators import rules
    df = spark.createDataFrame([(f"m{i}", fen, mv, 1000, "t", None) for i, (fen, mv, _) in enumerate(LEGALITY)],
                               schemas.STORED_PUZZLES)
    got = {r["puzzle_id"]: r["ply"] for r in rules.moves_legality(df).collect()}
    assert got == {f"m{i}": ply for i, (_, _, ply) in enumerate(LEGALITY) if ply is not None}


def test_algebraic_solution_lines(spark):
    from fianchetto.operators import rules
    got = {r["puzzle_id"]: r["solution"] for r in rules.san_solution(seed_puzzles(spark)).collect()}
    assert got["s0"] == "1... e5 2. Nf3 Nc6"
    assert got["s1"] == "4. Qxf7#"
    assert got["s2"] == "20... O-O-O"
    assert got["s3"] == "21. Ra8+ Kb7 22. Rxd8"
    assert got["s5"] == "51. Kd3"
    assert got["s6"] == "-" and got["s7"] == "-"


def test_algebraic_disambiguation_and_promotion(spark):
    from fianchetto.operators import rules
    df = spark.createDataFrame([
        ("d1", "4k3/8/8/8/8/8/4K3/R6R b - - 0 1", "e8d8 a1d1", 1000, "t", None),
        ("d0", "4k3/8/8/8/8/8/8/R3K2R b - - 0 1", "e8d8 a1d1", 1000, "t", None),
        ("d2", "4k3/P7/8/8/8/8/8/4K3 b - - 0 1", "e8f7 a7a8q", 1000, "t", None),
        ("d3", "4k3/8/8/8/8/8/N7/4K1N1 b - - 0 1", "e8f7 a2b4", 1000, "t", None),
        ("p1", "4k3/8/8/8/1b6/2N5/8/4K1N1 b - - 0 1", "e8f7 g1e2", 1000, "t", None),
        ("p2", "4k3/8/8/8/8/2N5/8/4K1N1 b - - 0 1", "e8f7 g1e2", 1000, "t", None),
        ("m1", "6k1/5ppp/8/8/8/8/8/R3K3 b - - 0 1", "g8h8 a1a8", 1000, "t", None),
        ("m2", "6k1/5pp1/8/8/8/8/8/R3K3 b - - 0 1", "g8h8 a1a8", 1000, "t", None),
    ], schemas.STORED_PUZZLES)
    got = {r["puzzle_id"]: r["solution"] for r in rules.san_solution(df).collect()}
    assert got["d1"] == "2. Rad1+"
    assert got["d0"] == "2. Rd1+"
    assert got["d2"] == "2. a8=Q"
    assert got["d3"] == "2. Nb4"
    assert got["p1"] == "2. Ne2" and got["p2"] == "2. Nge2"  # the knight on c3 is pinned in the first
    assert got["m1"] == "2. Ra8#"
    assert got["m2"] == "2. Ra8+"


def test_notation_needs_no_shuffle_and_knows_every_reply(spark):
    from fianchetto.operators import rules
    df = spark.createDataFrame([
        ("block", "6k1/3r1ppp/8/8/8/8/8/R3K3 b - - 0 1", "h7h6 a1a8", 1000, "t", None),
        ("back", "6k1/5ppp/8/8/3b4/8/8/R3K3 b - - 0 1", "d4e3 a1a8", 1000, "t", None),
        ("odd", "4k3/8/8/8/8/8/8/4K3 b - - 0 1", "e8d8 a1a8 junk e1e2", 1000, "t", None),
    ], schemas.STORED_PUZZLES)
    moves = rules.san_moves(df)
    assert "Exchange" not in moves._jdf.queryExecution().executedPlan().toString()
    got = {r["puzzle_id"]: r["san"] for r in moves.collect()}
    assert got == {"block": ["h6", "Ra8+"], "back": ["Be3", "Ra8#"], "odd": ["Kd8", "a1a8", "junk", "Ke2"]}


def test_pages_are_cuts_of_the_whole_listing(spark):
    from fianchetto.operators import search
    puzzles = flat(spark, [(f"p{i:03d}", 1000 + (i * 7) % 50) for i in range(300)])
    full = [tuple(r) for r in search.paginate(puzzles, None).orderBy("position").collect()]
    assert [r[0] for r in full] == list(range(1, 301))
    assert sorted(full, key=lambda r: (r[4], r[1])) == full
    for limit, offset in [(40, 0), (40, 120), (1, 299), (50, 290), (5, 300), (0, 10)]:
        page = [tuple(r) for r in search.paginate(puzzles, limit, offset).orderBy("position").collect()]
        assert page == full[offset:offset + limit]
