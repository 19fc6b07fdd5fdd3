"""Removal of passages that an earlier document, or the same one, already has.

Every run of ``length`` words is a window. Counting all windows exactly would
shuffle one row per word of the corpus, so a count-min sketch goes first: each
task counts its windows into two rows of cells, the sketches are merged, and
only windows whose every cell was hit twice can occur twice. These alone are
grouped exactly. The sketch can only overestimate, so no repeat is lost; its
size is fixed, and a corpus that overfills it just groups more windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import documents

ROWS = 2
BLOCK_BITS = 22
HELD = 1 << 22  # windows that a task holds before it hands on a sketch


def _hashed(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first words of texts, window starts and window hashes."""
    data, offsets = words.flat(batch.column("text"))
    starts, ends, first = words.spans(data, offsets)
    hashes = words.rolling(data, starts, ends, words.BASES[0])
    at = words.windows(hashes, first, length)
    return hashes, first, at, words.rolling(hashes, at, at + length, words.BASES[0])


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each window in one row of the sketch: its highest bits, or
    its lowest."""
    return (hashes >> np.uint64(64 - bits) if row == 0 else hashes & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _packed(cells: np.ndarray, base: int) -> bytes:
    """Sorted cells as the gaps between them, bytes of one rank together: these
    compress far better than one bit per cell while few are hit."""
    cells = np.unique(cells)
    gaps = np.diff(cells, prepend=np.uint32(base)).astype("<u4").view(np.uint8).reshape(-1, 4)
    return len(cells).to_bytes(4, "little") + pa.compress(gaps.T.tobytes(), "zstd", asbytes=True)


def _unpacked(block: bytes) -> np.ndarray:
    """One bit per cell of the block, set for the packed ones."""
    count = int.from_bytes(block[:4], "little")
    gaps = np.frombuffer(pa.decompress(block[4:], 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    bits = np.zeros(1 << BLOCK_BITS, bool)
    bits[np.cumsum(np.ascontiguousarray(gaps.T).view("<u4").ravel())] = True
    return np.packbits(bits, bitorder="little")


def _sketch(batches: Iterable[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Partial sketches: per row and block of cells, which were hit, and which
    were hit by a window that this part holds more than once."""
    def blocks(held):
        hashes = np.sort(np.concatenate(held))
        again = hashes[1:][hashes[1:] == hashes[:-1]]
        for row in range(ROWS):
            once, twice = np.sort(_cells(hashes, row, bits)), np.sort(_cells(again, row, bits))
            edges = np.arange(0, (1 << bits) + 1, 1 << BLOCK_BITS)
            a, b = np.searchsorted(once, edges), np.searchsorted(twice, edges)
            for k in np.flatnonzero(np.diff(a)):
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row], pa.int32()), "block": pa.array([k], pa.int32()),
                    "once": pa.array([_packed(once[a[k]:a[k + 1]], edges[k])], pa.binary()),
                    "twice": pa.array([_packed(twice[b[k]:b[k + 1]], edges[k])], pa.binary())})

    held, count = [], 0
    for batch in words.by_size(batches, "text"):
        held.append(_hashed(batch, length)[3])
        count += len(held[-1])
        if count >= HELD:
            yield from blocks(held)
            held, count = [], 0
    if count:
        yield from blocks(held)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial blocks, which come in order, one block at a time."""
    now, once, twice = None, None, None

    def done():
        return pa.RecordBatch.from_pydict({
            "row": pa.array([now[0]], pa.int32()), "block": pa.array([now[1]], pa.int32()),
            "twice": pa.array([twice.tobytes()], pa.binary())})

    for batch in batches:
        for part in batch.to_pylist():
            a, b = _unpacked(part["once"]), _unpacked(part["twice"])
            if now != (part["row"], part["block"]):
                if now:
                    yield done()
                now, once, twice = (part["row"], part["block"]), a, b
            else:
                once, twice = once | a, twice | b | (once & a)
    if now:
        yield done()


def window_sketch(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """The merged sketch, one bit per cell: 1 where the count is two or more.
    It has ``2 * 2**bits / 8`` bytes whatever the size of ``docs``."""
    merged = (docs.select("text").mapInArrow(partial(_sketch, length=length, bits=bits),
                                             "row int, block int, once binary, twice binary")
              .repartition("row", "block").sortWithinPartitions("row", "block")
              .mapInArrow(_merge, "row int, block int, twice binary"))
    sketch = np.zeros((ROWS, 1 << (bits - 3)), np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for part in merged.toLocalIterator():
        sketch[part["row"], part["block"] * size:(part["block"] + 1) * size] = np.frombuffer(part["twice"], np.uint8)
    return sketch


def _maybe_repeated(hashes: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cells = _cells(hashes, row, bits)
        found &= (sketch[row][cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1
    return found


def _candidates(batches: Iterable[pa.RecordBatch], sketch: Broadcast, length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Windows that may occur twice, under a 96-bit hash, with the first place
    of each in its document. They come in the order of the text: rows that
    share a document compress better in the shuffle."""
    for batch in words.by_size(batches, "text"):
        hashes, first, at, window = _hashed(batch, length)
        keep = _maybe_repeated(window, sketch.value, bits)
        at, window = at[keep], window[keep]
        doc = words.owner(first, at)
        order = np.argsort(window, kind="stable")
        same = (np.diff(window[order]) == 0) & (np.diff(doc[order]) == 0)
        order = np.sort(np.delete(order, np.flatnonzero(same) + 1))
        at, window, doc = at[order], window[order], doc[order]
        second = words.rolling(hashes, at, at + length, words.BASES[1])
        yield pa.RecordBatch.from_pydict({
            "high": pa.array(window.view(np.int64)), "low": pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            "doc_id": batch.column("doc_id").take(pa.array(doc)),
            "start": pa.array((at - first[doc]).astype(np.int32))})


def _without(batches: Iterable[pa.RecordBatch], sketch: Broadcast, length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Drop the words under windows that may occur twice and are not the first
    of their kind."""
    for batch in words.by_size(batches, "text"):
        _, first, at, window = _hashed(batch, length)
        keep = _maybe_repeated(window, sketch.value, bits)
        count = int(first[-1])
        earliest = np.zeros(count + 1, bool)
        places = batch.column("places")
        doc = np.repeat(np.arange(len(batch)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        place = places.flatten().to_numpy()
        own = place < np.diff(first)[doc]  # others are of a longer text with the same id
        earliest[first[doc[own]] + place[own]] = True
        unordered = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        gone = at[keep & ~earliest[at] & ~unordered[words.owner(first, at)]]
        change = np.zeros(count + length + 1, np.int32)
        change[gone] += 1
        change[gone + length] -= 1
        kept = np.cumsum(change)[:count] == 0
        texts, removed = [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            own = kept[first[k]:first[k + 1]]
            found = (text or "").encode().split()
            removed.append(len(own) - int(own.sum()))
            texts.append(b" ".join(compress(found, own.tolist()) if removed[-1] else found).decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
            "n_words": pa.array(np.diff(first)), "n_removed": pa.array(removed, pa.int64())})


def without_repeated_passages(docs: DataFrame, length: int = 20, sketch_bits: int = 28) -> DataFrame:
    """Texts of ``docs`` (``doc_id long``, ``text string``) without the words
    of any ``length``-word window that starts earlier too: in a document with
    a smaller id, or earlier in the same one.

    Windows are judged on the input. Kept words are joined by one space.
    Returns ``doc_id, text, n_words, n_removed``, one row per input row. A null
    text has no words. A document without an id has no order among the others:
    it is kept whole and takes nothing from them. Rows that repeat a document,
    id included, all get that document's result. Different texts under one id
    count as one document: a passage stays where it is first in any of them,
    and so does one at the same place in another. Other columns are ignored.

    ``sketch_bits`` sets the cells per sketch row; the merged sketch, which
    every task holds, takes 64 MB at 28.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(window_sketch(docs, length, sketch_bits))
    settings = {"sketch": sketch, "length": length, "bits": sketch_bits}
    earliest = (docs.where("doc_id is not null")
                .mapInArrow(partial(_candidates, **settings), "high long, low int, doc_id long, start int")
                .groupBy("high", "low").agg(F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id"))
                .groupBy("doc_id").agg(F.collect_list("start").alias("places")))
    return docs.join(earliest, "doc_id", "left").mapInArrow(
        partial(_without, **settings), "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words a 20-word passage seen before covers, and
    a digest of what remains."""
    return without_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
