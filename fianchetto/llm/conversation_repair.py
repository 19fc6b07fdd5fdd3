"""Cheapest repair of damaged conversations, by lightest derivation.

A good conversation has at most one system turn, first, and then user and
assistant turns in turn. A repair keeps, relabels or deletes each turn and may
insert empty ones. Items say how far a conversation is repaired and whose turn
comes next; every edit derives one item from another at a cost. An agenda hands
out items by cost, then by the edits' letters. Adding an edit never makes either
smaller, so an item is final when it is taken, and so is the goal.

Long conversations are repaired in blocks, for every way that a block can be
entered and left, and blocks are then joined by the same agenda.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.llm.scratch import staged
from fianchetto.llm.turns import ORDER, batched, groups, ordered, placed

BLOCK = 256  # turns that are repaired at a time
JOINED = 16  # blocks that are joined at a time
WHITE = " \t\n\x0b\f\r"
# Places in a conversation, and where a turn of each role leads from there.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
GOALS = (START, AFTER_ASSISTANT)
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
Edge = tuple[int, int, str]  # place that it leads to, cost, letters of the edits
INSERTS = {place: [(to, INSERT, "I") for role, to in NEXT[place].items() if role in "ua"] for place in NEXT}


def _edits(code: str) -> dict[int, list[Edge]]:
    """What can be done with a turn: ``x`` must go; others have their role's
    initial, in upper case if the text is cut off, or ``-`` and ``_``."""
    edges = {place: [(place, DELETE, "D")] for place in NEXT}
    if code != "x":
        more = TRUNCATED if code in "SUA_" else 0
        for place, following in NEXT.items():
            edges[place] += [(to, more, "K") for role, to in following.items() if role == code.lower()]
            edges[place] += [(to, more + RELABEL, "R") for role, to in following.items() if role in "ua"]
    return edges


EDITS = {code: _edits(code) for code in "xsuaSUA-_"}


def lightest(steps: list[dict[int, list[Edge]]], start: int, inserts: dict[int, list[Edge]], goals: tuple[int, ...] | None = None) -> dict[int, tuple[int, str]]:
    """The cheapest way from ``start`` through all ``steps`` to each place, as
    cost and letters; with ``goals``, only to the first of them reached."""
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, letters, step, place = heappop(agenda)
        if (step, place) in final:
            continue
        final.add((step, place))
        if step == len(steps):
            found[place] = (cost, letters)
            if goals and place in goals:
                return {place: found[place]}
        for to, more, edit in inserts.get(place, ()):
            if (step, to) not in final:
                heappush(agenda, (cost + more, letters + edit, step, to))
        if step < len(steps):
            for to, more, edit in steps[step].get(place, ()):
                if (step + 1, to) not in final:
                    heappush(agenda, (cost + more, letters + edit, step + 1, to))
    return found


WAYS = "array<struct<start: int, stop: int, cost: long, audit: string>>"


def _joined_ways(rows: Iterable[dict], steps_of, inserts: dict[int, list[Edge]]) -> Iterator[dict]:
    for row in rows:
        steps, starts = steps_of(row), (START,) if row["block"] == 0 else NEXT
        # A conversation in one block needs no other way than the best.
        goals = GOALS if row["block"] == 0 and row["only"] else None
        yield {"conv_id": row["conv_id"], "block": row["block"], "ways": [
            {"start": start, "stop": stop, "cost": cost, "audit": letters}
            for start in starts for stop, (cost, letters) in lightest(steps, start, inserts, goals).items()]}


def _ways_schema() -> pa.Schema:
    way = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("ways", pa.list_(way))])


def _coded(row: dict) -> list[dict[int, list[Edge]]]:
    return [EDITS[code] for code in row["codes"]]


def _chained(row: dict) -> list[dict[int, list[Edge]]]:
    steps = []
    for ways in row["blocks"]:
        steps.append({})
        for way in ways:
            steps[-1].setdefault(way["start"], []).append((way["stop"], way["cost"], way["audit"]))
    return steps


def _solve(batches: Iterable[pa.RecordBatch], steps_of, inserts: dict[int, list[Edge]]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(0, len(batch), 1000) for row in batch.slice(at, 1000).to_pylist())
    return batched(_joined_ways(rows, steps_of, inserts), _ways_schema())


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, initial, fault, next`` per turn; ``next`` is the
    initial of the turn after it."""
    kept = F.rtrim("text", F.lit(WHITE))
    light = turns.select("conv_id", *ORDER, F.xxhash64(F.lit(1), "text").alias("hash2"), (kept == "").alias("blank"),
                         (~F.substring(kept, -1, 1).isin(*".!?")).alias("truncated"))
    light = placed(light, ORDER)
    firsts = light.groupBy("conv_id", "role", "hash", "hash2").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    following = light.select("conv_id", (F.col("place") - 1).alias("place"), initial.alias("next"))
    return light.join(firsts, ["conv_id", "place"], "left").join(following, ["conv_id", "place"], "left").select(
        "conv_id", "turn", "place", initial.alias("initial"), "next",
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated").alias("fault"))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of ``conversations`` (``conv_id long, turn
    long, role string, text string``), one row for each that has turns.

    Turns stand in the order of ``turn``, nulls first, then of role and text.
    Returns ``conv_id, n_turns, gaps`` (missing turn numbers), how many turns
    are ``blank``, else a ``duplicate`` of an earlier one, else ``truncated``,
    how many neighbours cannot follow each other (``illegal``), and the
    ``cost`` and ``audit`` of the repair: a letter per edit, Keep, Rerole,
    Delete or Insert, in order. Of equally cheap repairs the first in ASCII
    order is taken. Null roles and texts count as one space. Rows without a
    ``conv_id`` and other columns are ignored.
    """
    faults = staged(_faults(ordered(conversations, " ")), "turn-faults")
    legal = F.concat("initial", "next").isin("su", "ua", "au")
    counts = faults.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.max("turn").alias("high"), F.min("turn").alias("low"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("next").isNotNull() & ~legal).alias("illegal"))
    numbers = faults.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("turn").alias("numbers"))

    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.translate(initial, "sua-", "SUA_"))
            .otherwise(initial))
    spread = faults.select("conv_id", "place", F.floor(F.col("place") / BLOCK).alias("block"), code.alias("code"))
    blocks = spread.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("turns"))
    total = counts.select("conv_id", (F.col("n_turns") <= BLOCK).alias("only"))
    ways = staged(blocks.join(total, "conv_id").select("conv_id", "block", "only", F.array_join("turns.code", "").alias("codes"))
                  .mapInArrow(partial(_solve, steps_of=_coded, inserts=INSERTS), f"conv_id long, block long, ways {WAYS}"), "repair-ways")
    last = ways.agg(F.max("block")).first()[0] or 0
    while last:
        last //= JOINED
        together = ways.groupBy("conv_id", F.floor(F.col("block") / JOINED).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("block").alias("at"), "ways"))).alias("parts"))
        ways = staged(together.select("conv_id", "block", F.lit(last == 0).alias("only"), F.col("parts.ways").alias("blocks"))
                      .mapInArrow(partial(_solve, steps_of=_chained, inserts={}), f"conv_id long, block long, ways {WAYS}"), "repair-ways")
    # The agenda has left one way: the best that ends as a conversation may.
    return (counts.join(numbers, "conv_id").join(ways.select("conv_id", F.col("ways")[0].alias("best")), "conv_id")
            .select("conv_id", "n_turns", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
                    "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit"))


TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for (conv_id,), turns in groups(batches, "text", "conv_id"):
            audit, place = next(turns)["audit"], 0
            shift = (len(audit) - audit.count("D")) % 2  # a system turn comes first
            for edit in audit:
                turn = next(turns) if edit != "I" else {"text": ""}
                if edit != "D":
                    role = turn["role"] if edit == "K" else ("user", "assistant")[(place - shift) % 2]
                    yield {"conv_id": conv_id, "place": place, "role": role, "text": turn["text"], "edit": edit}
                    place += 1

    return batched(rows(), TURNS)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``conversations`` after the repairs in ``plans``, as
    ``conv_id, place, role, text, edit``; deleted turns are left out.

    Texts are dealt once, by conversation, and each conversation follows its
    plan turn by turn: partitions hold whole conversations, in order.
    """
    turns = ordered(conversations, " ").withColumn("audit", F.lit(None).cast("string"))
    plan = plans.select("conv_id", "audit")
    for field in turns.schema[1:-1]:
        plan = plan.withColumn(field.name, F.lit(None).cast(field.dataType))
    return (turns.unionByName(plan).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(_repair, "conv_id long, place long, role string, text string, edit string"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for (conv_id,), turns in groups(batches, "text", "conv_id"):
            digest = hashlib.sha256()
            for turn in turns:
                digest.update(f"{chr(10) if turn['place'] else ''}{turn['role']}:{turn['text']}".encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    return batched(rows(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repaired_digests(turns: DataFrame) -> DataFrame:
    """A digest per conversation of the result of ``repaired_turns``: lines of
    role and text."""
    return turns.mapInArrow(_digest, "conv_id long, repaired_sha256 string")
