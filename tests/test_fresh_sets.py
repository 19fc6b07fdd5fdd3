"""Fresh selections for repeated requests against playing them one by one."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from fianchetto.operators.fresh_sets import fresh_sets
from fianchetto.operators.requests import normalize_requests
from fianchetto.operators.sampling import bucket_geometry
from fianchetto.plans import requests as plans
from fianchetto.plans.sql import statement
from fianchetto.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def sample(matches, lo, hi, n):
    """(rating, id, tier) of the picks, by the definition of a sample."""
    width, count = bucket_geometry(lo, hi, n)
    firsts = {}
    for rating, puzzle in sorted(matches):
        firsts.setdefault(min((rating - lo) // width, count - 1), (rating, puzzle))
    rest = sorted(set(matches) - set(firsts.values()))
    return sorted([(*m, 0) for m in firsts.values()] + [(*m, 1) for m in rest[:n - len(firsts)]])


def played(requests, puzzles):
    groups = defaultdict(list)
    when = {r["request_id"]: r["requested_at"] for r in requests.collect()}
    for r in normalize_requests(requests, puzzles).collect():
        groups[tuple(r)[1:]].append((when[r["request_id"]], r["request_id"]))
    stored = [(p["rating"], p["puzzle_id"], (p["themes"] or "").split(), (p["opening_tags"] or "").split())
              for p in puzzles.collect() if p["rating"] is not None]
    rows = []
    for (theme, opening, lo, hi, n), asked in groups.items():
        matches = {(r, p) for r, p, themes, openings in stored
                   if lo <= r <= hi and (not theme or theme in themes) and (not opening or opening in openings)}
        left, turn = set(matches), 1
        for place, (_, request) in enumerate(sorted(asked)):
            if place and len(left) < n:
                left, turn = set(matches), turn + 1
            picks = sample(left, lo, hi, n)
            left -= {pick[:2] for pick in picks}
            rows += [(request, i, puzzle, rating, tier, turn) for i, (rating, puzzle, tier) in enumerate(picks, 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_turns_on_uneven_buckets(spark, seed):
    """Made-up puzzles with crowded, thin and empty ratings."""
    rng = random.Random(seed)
    ratings = [rng.choice([1000, 1001, 1010, 1011, 1012, 1040, 1090, 1100]) for _ in range(150)]
    puzzles = spark.createDataFrame([(f"{rng.choice('aBc')}{i:03d}", "", "", r, rng.choice(["fork", "pin fork", None]), None) for i, r in enumerate(ratings)],
                                    tables.schemas.STORED_PUZZLES)
    kinds = [("fork", 1000, 1100, 7), (None, 1000, 1100, 3), ("pin", 1005, 1050, 40), ("none", 1000, 1100, 5), ("", 1000, 1002, 1)]
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    asked = [(f"r{i}", theme, None, lo, hi, n, start + dt.timedelta(seconds=rng.randrange(60)))
             for i, (theme, lo, hi, n) in enumerate(rng.choices(kinds, weights=[4, 8, 1, 1, 3], k=160))]
    requests = spark.createDataFrame(asked, tables.schemas.REQUESTS)
    assert spark_rows(fresh_sets(requests, puzzles)) == played(requests, puzzles)


def test_picks_are_not_sorted_for_their_positions(spark):
    plan = plans.request_fresh_sets(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" in plan and not re.search(r"row_number\(\) windowspecdefinition\([^)]*\bpos#", plan)
