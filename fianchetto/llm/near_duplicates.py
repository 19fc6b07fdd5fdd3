"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation scatters the
shingles, a second one, shifted by k, gives coordinate k of the signature: two
permutations serve for any number of coordinates. Equal runs of coordinates
(bands) propose pairs; a link needs the stated Jaccard similarity of the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.graph import components
from fianchetto.llm.scratch import documents, staged

BAND = 6  # coordinates in a band
TOGETHER = 1 << 19  # bytes of text that a task works on at a time
MISSED = 1e-5  # chance that a pair right at the threshold shares no band
FACTORS = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)
PARITY = [f"parity{i}" for i in range(8)]  # 64 bits each


def _minima(scattered: np.ndarray, edges: np.ndarray, coordinates: int) -> np.ndarray:
    """Per coordinate k and text the least ``permuted(shingle + k)``.

    The permutation of the 32-bit numbers is a product with an odd number, a
    fold of the high bits onto the low ones, and another product. The first
    product of a shifted shingle is that of the shingle plus a constant.
    """
    product = scattered * FACTORS[0]
    x, high = np.empty_like(product), np.empty_like(product)
    least = np.empty((coordinates, len(edges)), np.uint32)
    for k in range(coordinates):
        np.add(product, np.uint32(k * int(FACTORS[0]) % (1 << 32)), out=x)
        np.right_shift(x, np.uint32(15), out=high)
        np.bitwise_xor(x, high, out=x)
        np.multiply(x, FACTORS[1], out=x)
        np.minimum.reduceat(x, edges, out=least[k])
    return least


def _shingles(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and 48-bit shingle hashes, sorted, each pair once."""
    data, offsets = words.flat(batch.column("text"))
    data = words.lower_ascii(data)
    starts, ends, first = words.spans(data, offsets)
    hashes = words.rolling(data, starts, ends, words.BASES[0])
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    at = np.concatenate([words.windows(hashes, first, size), first[short]])
    until = np.concatenate([at[:len(at) - len(short)] + size, first[short + 1]])
    found = words.rolling(hashes, at, until, words.BASES[1]) >> np.uint64(16)
    key = np.unique(words.owner(first, at).astype(np.uint64) << np.uint64(48) | found)
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1)


def _parities(text: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    """Per text 512 bits: whether an odd number of its shingles fall on each.

    A shingle that only one of two sets has changes one bit, so the sets differ
    in at least as many shingles as their bits do.
    """
    bits = 64 * len(PARITY)
    odd = np.bincount(text * bits + (found % np.uint64(bits)).astype(np.int64), minlength=texts * bits) & 1
    return np.packbits(odd.astype(bool).reshape(texts, bits), axis=1).view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in words.by_size(batches, "text", TOGETHER):
        text, found = _shingles(batch, size)
        edges = np.flatnonzero(np.diff(text, prepend=-1))
        if not len(edges):
            continue
        least = _minima((found >> np.uint64(16)).astype(np.uint32), edges, bands * BAND)
        keys = np.empty((len(edges), bands), np.uint64)
        for band in range(bands):
            key = np.full(len(edges), band, np.uint64)
            for k in range(band * BAND, (band + 1) * BAND):
                key = words.mix(key * np.uint64(words.BASES[0]) + least[k])
            keys[:, band] = key
        parities = _parities(np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(text)))), found, len(edges))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("doc_id").take(pa.array(text[edges])),
            "n_shingles": pa.array(np.diff(np.append(edges, len(text)))),
            "digest": pa.array(np.add.reduceat(words.mix(found), edges).view(np.int64)),
            "digest2": pa.array(np.add.reduceat(words.mix(found ^ np.uint64(words.BASES[1])), edges).view(np.int64)),
            **{name: pa.array(parities[:, i]) for i, name in enumerate(PARITY)},
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                              pa.array(keys.ravel().view(np.int64)))})


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in words.by_size(batches, "text", TOGETHER):
        text, found = _shingles(batch, size)
        edges = np.searchsorted(text, np.arange(len(batch) + 1))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("doc_id"),
            "shingles": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(found.view(np.int64)))})


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = staged(docs.join(wanted, "doc_id", "left_semi").mapInArrow(partial(_sets, size=size), "id long, shingles array<long>")
                  .dropDuplicates(["id"]), "shingle-sets")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def _may_link(percent: int) -> Column:
    """Whether a member and a pivot can be similar enough, by the sizes and
    parities of their sets; never false for a pair that is."""
    changed = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"pivot.{name}"))) for name in PARITY), F.lit(0))
    differ = F.greatest(changed, F.abs(F.col("n_shingles") - F.col("pivot.n_shingles")))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles") + F.col("pivot.n_shingles"))


def _similar_components(docs: DataFrame, members: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Components (``id, component``) of the links between members of the same
    band bucket (``key, id``); none if there is no link. ``sketches`` has the
    set size and parities of every ``id``.

    Members are compared with pivots of their bucket, not with each other:
    most large buckets hold one component, which the first pivot finds. A
    bucket that still holds several goes on with more pivots each time, until
    each pair of its members has been compared or joined otherwise.
    """
    found, pivots = None, 1
    while True:
        if found is not None:
            members = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        else:
            members = members.withColumn("component", F.col("id"))
        mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = members.join(mixed.select("key"), "key", "left_semi")
        if pivots == 1:
            members = members.join(sketches, "id")
        members = staged(members, "bucket-members")
        if members.isEmpty():
            return found
        chosen = (members.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(pivots)).alias("part"))
                  .agg(F.min(F.struct("id", "component", "n_shingles", *PARITY)).alias("pivot")).drop("part"))
        pairs = staged(members.join(chosen, "key").where((F.col("component") != F.col("pivot.component")) & _may_link(percent))
                       .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            new = staged(_linked(docs, pairs, size, percent), "similar")
            if not new.isEmpty():
                # What is joined already stands for the links that joined it.
                found = staged(components(new if found is None else new.union(found.select("id", "component"))), "components")
        members = members.drop("component").join(chosen.select("key", "pivot.id"), ["key", "id"], "left_anti")
        pivots *= 16


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id long, text string``) that links of at
    least ``percent`` per cent Jaccard similarity connect.

    A-Z count as a-z; a set holds the distinct runs of ``shingle`` words, or
    all words as one run if there are fewer. Returns ``doc_id, n_shingles,
    component_id, kept``, one row per input row: the component is the smallest
    ``doc_id`` reachable, and that document is the one to keep. A text that is
    null or has no word has no shingles and no links. Without an id a document
    is linked with nothing: it is kept, under a null component. Rows that
    repeat a document stay with it. Other columns are ignored.

    Documents with equal sets are one class from the start, so a group of
    copies costs one row however large it is.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    bands = ceil(log(MISSED) / log(1 - (percent / 100) ** BAND))
    signed = staged(docs.where("doc_id is not null").mapInArrow(
        partial(_signatures, size=shingle, bands=bands),
        ", ".join(["id long, n_shingles long, digest long, digest2 long", *(f"{name} long" for name in PARITY), "bands array<long>"])),
        "signatures")
    same = ["n_shingles", "digest", "digest2"]
    classes = staged(signed.groupBy(*same).agg(F.min("id").alias("first")), "classes")
    firsts = staged(signed.join(classes, same).where("id = first").drop("first").dropDuplicates(["id", "digest"]), "firsts")
    found = _similar_components(docs, firsts.select("id", F.explode("bands").alias("key")),
                                firsts.select("id", "n_shingles", *PARITY), shingle, percent)
    groups = signed.select("id", *same).distinct().join(classes, same)
    if found is not None:
        groups = groups.join(found.select(F.col("id").alias("first"), "component"), "first", "left")
    else:
        groups = groups.withColumn("component", F.lit(None).cast("long"))
    groups = groups.groupBy(F.col("id").alias("doc_id")).agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "first")).alias("component_id"))
    return (docs.select("doc_id").join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its group at 85 % similarity of three-word shingles, and
    whether it is the one that stands for the group."""
    return near_duplicates(documents(spark, folder), shingle=3, percent=85)
