"""New puzzles for repeated requests.

Requests with equal parameters take turns: each gets a sample of the matches
that the ones before left over, until too few are left and a new round starts
with all of them. Played one after another, a popular parameter set would be
one long task. But a sample always takes the lowest matches of a bucket first,
so what the first ``s`` samples of a round took is the beginning of each
bucket, and its length follows from the buckets' sizes alone:

* every bucket gave one match to each sample, as far as it had them;
* the rest of the ``s * n`` matches came from the lowest buckets, in order.

So every request is answered on its own, from its turn and the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.operators import batch_sampling as bs
from fianchetto.operators.ordering import number_sorted
from fianchetto.operators.requests import normalize_requests

TURN = [*bs.PARAMS, "turn"]


def _taken(turns: Column) -> Column:
    """How many matches of a bucket the first ``turns`` samples of a round took."""
    sample = Window.partitionBy(*TURN)
    lower = sample.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    each = F.least("matches", turns)
    room = F.col("matches") - each
    top_up = turns * F.col("n_puzzles") - F.sum(each).over(sample) - F.coalesce(F.sum(room).over(lower), F.lit(0))
    return each + F.least(room, F.greatest(top_up, F.lit(0)))


def with_turns(asked: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each request's ``round`` (1..) and ``turn`` in it (0..). Requests are
    numbered by a distributed sort, since one parameter set may have most."""
    numbered = number_sorted(asked, [*bs.PARAMS, "requested_at", "request_id"], "number")
    turns = F.greatest(F.floor(F.sum("matches") / F.first("n_puzzles")), F.lit(1))
    sets = (numbered.groupBy(*bs.PARAMS).agg(F.min("number").alias("first"))
            .join(buckets.groupBy(*bs.PARAMS).agg(turns.alias("turns")), bs.PARAMS))
    place = F.col("number") - F.col("first")
    return numbered.join(sets, bs.PARAMS).select(
        "request_id", *bs.PARAMS, (place % F.col("turns")).alias("turn"), (F.floor(place / F.col("turns")) + 1).cast("int").alias("round"))


def fresh_sets(requests: DataFrame, puzzles: DataFrame) -> DataFrame:
    """A selection for every request in which no puzzle comes again for equal
    parameters within a round. Requests without matches have no rows."""
    asked = normalize_requests(requests, puzzles).join(requests.select("request_id", "requested_at"), "request_id")
    params = asked.select(*bs.PARAMS).distinct().checkpoint(eager=True)
    keyed = bs.keyed_candidates_from_tags(puzzles, params.select(*bs.KEY).distinct())
    buckets = bs.bucket_spans(bs.rating_counts(keyed), params).checkpoint(eager=True)
    served = with_turns(asked, buckets).checkpoint(eager=True)
    # A popular parameter set has very many turns: they are spread over tasks.
    spans = served.select(*TURN).distinct().join(buckets, bs.PARAMS).repartition(*TURN).select(
        *TURN, "bucket", (F.col("below") + _taken(F.col("turn")) + 1).alias("from"), (F.col("below") + _taken(F.col("turn") + 1)).alias("to"))
    # A pick's position follows from the sizes of the lower buckets' spans, so the picks are never sorted.
    lower = Window.partitionBy(*TURN).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.greatest(F.col("to") - F.col("from") + 1, F.lit(0))).over(lower), F.lit(0))
    picks = (spans.withColumn("before", before).where(F.col("to") >= F.col("from"))
             .select(*TURN, "from", "before", F.explode(F.sequence("from", "to")).alias("pos"))
             .select(*TURN, "pos", (F.col("before") + F.col("pos") - F.col("from") + 1).cast("int").alias("position"),
                     F.when(F.col("pos") == F.col("from"), 0).otherwise(1).alias("tier")))
    found = picks.join(bs.numbered_candidates(keyed), [*bs.KEY, "pos"])
    return served.join(found, TURN).select("request_id", "position", "puzzle_id", F.col("score").alias("rating"), "tier", "round")
