"""Which beginnings conversations share, as the nodes of a trie.

A node is a sequence of first turns; conversations that begin with it are its
members. Totals over everything below a node are summed in bands of depth. Each
node adds itself to its ancestors in its own band only. Then the tops of the
bands, with what their bands hold, form a trie that is as many times shallower
as a band is high. That one is summed the same way, and its totals go down to
the band above each top. So a turn costs a bounded number of rows, and there
are as many rounds as the depth has digits in base ``BAND``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.llm.scratch import staged
from fianchetto.llm.turns import ORDER, batched, groups, ordered, placed

BAND = 16
IDS = 1 << 16  # conversation ids that are joined at a time
KEY = "struct<depth: long, high: long, low: long>"
SUMS = ("n_leaves", "saved_tokens")


def _key(depth: Column, high: Column | str, low: Column | str) -> Column:
    return F.struct(depth.alias("depth"), F.col(high).alias("high") if isinstance(high, str) else high.alias("high"),
                    F.col(low).alias("low") if isinstance(low, str) else low.alias("low"))


def _above(rows: DataFrame, depth: Column) -> DataFrame:
    """``rows`` with ``above``: the ancestors of each node from the top of the
    band in which its parent is. No window holds more than a band."""
    band = Window.partitionBy("conv_id", F.floor((depth - 1) / BAND)).orderBy(depth).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("above", F.collect_list("parent").over(band))


def _added(nodes: DataFrame, sums: DataFrame, ancestors: Column) -> DataFrame:
    """``sums`` of nodes, each added to its ``ancestors`` (``key`` and sums)."""
    return (sums.join(nodes.select("key", ancestors.alias("to")), "key").select(F.explode("to").alias("key"), *SUMS)
            .groupBy("key").agg(*[F.sum(name).alias(name) for name in SUMS]))


def _totals(paths: DataFrame, nodes: DataFrame, own: DataFrame, depth: Column, deepest: int) -> DataFrame:
    """Sums of ``own`` (``key`` and sums) over each node and all below it.

    ``nodes`` has ``key`` and ``above``; ``paths`` the same for each
    conversation, with ``conv_id`` and ``parent``.
    """
    top = depth % BAND == 0
    in_band = staged(_added(nodes, own, F.when(top, F.array("key")).otherwise(F.concat(F.array("key"), "above"))), "trie-bands")
    if deepest < BAND:
        return in_band
    tops = paths.where(top).withColumn("parent", F.col("above")[0]).drop("above")
    tops = staged(_above(tops, depth / BAND), "trie-tops")
    top_nodes = tops.groupBy("key").agg(F.min("above").alias("above"))
    root = nodes.where("key.depth = 0")
    top_nodes = top_nodes.unionByName(root.select("key", "above"))
    below = _totals(tops, top_nodes, in_band.where(top), depth / BAND, deepest // BAND)
    down = _added(nodes.where(top), below, F.col("above"))
    return staged(in_band.unionByName(down).groupBy("key").agg(*[F.sum(name).alias(name) for name in SUMS]), "trie-totals")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for (depth, high, low), parts in groups(batches, "ids", "depth", "high", "low"):
            digest = hashlib.sha256()
            for k, part in enumerate(parts):
                digest.update(f"{',' if k else ''}{part['ids']}".encode())
            yield {"depth": depth, "high": high, "low": low, "ends_sha256": digest.hexdigest()}

    return batched(rows(), pa.schema([*((name, pa.int64()) for name in ("depth", "high", "low")), ("ends_sha256", pa.string())]))


def _ends(last: DataFrame) -> DataFrame:
    """Per node a digest of the ids of the conversations that end there. Ids
    are joined in parts, so that a task sees few rows of a frequent end."""
    part = F.floor(F.col("conv_id") / IDS)
    joined = last.groupBy("key", part.alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return (joined.select("key.*", "part", "ids").repartition("depth", "high", "low").sortWithinPartitions("depth", "high", "low", "part")
            .mapInArrow(_digest, "depth long, high long, low long, ends_sha256 string")
            .select(_key(F.col("depth"), "high", "low").alias("key"), "ends_sha256"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of the first turns of ``conversations`` (``conv_id long, turn
    long, role string, text string``), one row per node.

    Turns stand in the order of ``turn``, nulls first, then of role and text;
    two are the same if role and text are. The root, at depth 0, has all
    conversations as members, those of ``ids`` (``conv_id``) without turns too.
    Returns ``conv_id`` (the smallest member) and ``depth``, which name a node;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``
    and ``saved_tokens`` of the node and all below it: nodes without children,
    and the words that members after the first need not process again; and
    ``ends_sha256``, a digest of the comma-joined ids of members that end here.
    Null roles and texts are empty; rows without a ``conv_id`` and other
    columns are ignored. Without conversations there is no node.
    """
    turns = ordered(conversations)
    known = turns.select("conv_id")
    if ids is not None:
        known = known.union(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = known.distinct()
    light = turns.select("conv_id", *ORDER, F.xxhash64(F.lit(1), "text").alias("hash2"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    light = placed(light, ORDER).select("conv_id", "place", "words", F.xxhash64("place", "role", "hash", "hash2").alias("high"),
                                        F.xxhash64("hash2", "place", "hash", "role").alias("low"))
    path = placed(light.withColumnRenamed("place", "at"), ["at"], ("high", "low"))
    before = _key(F.col("place"), F.col("high_so_far").bitwiseXOR(F.col("high")), F.col("low_so_far").bitwiseXOR(F.col("low")))
    depth = F.col("key.depth")
    paths = staged(_above(path.select("conv_id", "words", before.alias("parent"), _key(F.col("place") + 1, "high_so_far", "low_so_far").alias("key")), depth),
                   "trie-paths")

    root = F.lit(0).cast("long")
    root = _key(root, root, root).cast(KEY)
    last = ids.join(paths.groupBy("conv_id").agg(F.max("key").alias("key")), "conv_id", "left").withColumn("key", F.coalesce("key", root))
    nodes = paths.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("words").alias("words"),
                                     F.min("parent").alias("parent"), F.min("above").alias("above"))
    top = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("key"), "n_convs", "conv_id", F.lit(0).alias("words"), F.lit(None).cast(KEY).alias("parent"), F.array().cast(f"array<{KEY}>").alias("above"))
    nodes = staged(nodes.unionByName(top), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    own = nodes.select("key", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = nodes.agg(F.max(depth)).first()[0] or 0
    totals = _totals(paths.select("conv_id", "key", "parent", "above"), nodes.select("key", "above"), own, depth, deepest)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(totals, "key").join(_ends(last), "key", "left")
            .select("conv_id", depth.alias("depth"), "parent_conv_id", "n_convs", "n_children", *SUMS,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
