"""Byte-level BPE without regular expressions, and its inverse.

Texts are cut into pieces by a small automaton over classes of code points.
Its step for one character is a function from state to state, and functions
compose associatively: blocks of a text are summarised side by side, the
summaries combined, and every state then follows at once. Each distinct piece
is merged by rank once and remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import documents

# What a character does, given those after it. A white-space run before other
# text leaves its last character for the next piece.
LETTER, NUMBER, OTHER, WHITE, LAST_SPACE, LAST_WHITE, SHORT, LONG = range(8)
# The piece that is open after a character. CLOSED: none; ONE, TWO: letters
# that a contraction such as 's or 're still takes.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, SPACE, ONE, TWO = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED = 1 << 19
TOGETHER = 1 << 18  # bytes of text that a task works on at a time


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a new piece begins, by character kind and
    state. Kinds from 8 on are those of a text's first character."""
    into, cut = np.zeros((16, 8), np.uint8), np.zeros((16, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, WHITE: IN_WHITE}
    for kind in range(8):
        for state in range(8):
            if state in (ONE, TWO):
                step = (CLOSED if state == ONE else ONE, False)
            elif kind in runs:
                step = (runs[kind], state != runs[kind] and (state != SPACE or kind == WHITE))
            elif kind in (SHORT, LONG):
                step = (IN_OTHER, False) if state in (IN_OTHER, SPACE) else (ONE if kind == SHORT else TWO, True)
            else:
                step = (SPACE if kind == LAST_SPACE else CLOSED, True)
            into[kind, state], cut[kind, state] = step
    into[8:], cut[8:] = into[:8, [CLOSED]], cut[:8, [CLOSED]]
    return into, cut


INTO, CUT = _steps()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or WHITE for every code point. The properties
    come from the ``regex`` package, whose Unicode version is newer than the
    standard library's."""
    low = "".join(map(chr, range(0xD800)))
    high = "".join(map(chr, range(0xE000, 0x110000)))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for start, text in ((0, low), (0xE000, high)):
            for run in regex.finditer(name, text):
                table[start + run.start():start + run.end()] = kind
    table[WHITE_SPACE] = WHITE
    return table


def _kinds(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The kind of every character; ``first`` marks where texts begin."""
    kind = _classes()[points]
    ahead = np.concatenate([kind[1:], [WHITE]])
    ahead[np.flatnonzero(first[1:])] = WHITE
    last = (kind == WHITE) & (ahead != WHITE)
    kind[last] = np.where(points[last] == 32, LAST_SPACE, LAST_WHITE)
    quotes = np.flatnonzero(points == 39)
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    starts = np.concatenate([first, [True, True]])
    one, two = padded[quotes + 1], padded[quotes + 2]
    near = ~starts[quotes + 1]
    kind[quotes[near & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind[quotes[near & ~starts[quotes + 2] & pair]] = LONG
    kind[first] += 8
    return kind


def _cuts(kind: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character, by an associative scan."""
    width = max(1, int(len(kind) ** 0.5))
    rows = -(-len(kind) // width)
    steps = np.full(rows * width, OTHER, np.uint8)
    steps[:len(kind)] = kind
    steps = np.ascontiguousarray(steps.reshape(rows, width).T).astype(np.intp) * 8
    flat, cut = INTO.ravel(), CUT.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))  # the function of each block
    for step in steps:
        whole = flat[step[:, None] + whole]
    state = np.empty(rows, np.uint8)  # the state in which each block begins
    now = CLOSED
    for k, block in enumerate(whole.tolist()):
        state[k] = now
        now = block[now]
    found = np.empty((width, rows), bool)
    for k, step in enumerate(steps):
        at = step + state
        found[k] = cut[at]
        state = flat[at]
    return found.T.ravel()[:len(kind)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece of each text begins."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    return at[_cuts(_kinds(points, first[at]))]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until none has a
    rank. Long pieces keep their pairs in a heap, so that time stays near
    linear."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) < 64:
        none = len(ranks)
        parts = [piece[k:k + 1] for k in range(len(piece))]
        pairs = [ranks.get(piece[k:k + 2], none) for k in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < none:
            k = pairs.index(best)
            parts[k] += parts.pop(k + 1)
            del pairs[k]
            if k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
            if k:
                pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
        return [ranks[p] for p in parts]
    end, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece)))
    heap = [(ranks[piece[k:k + 2]], k, k + 2) for k in range(len(piece) - 1) if piece[k:k + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, k, stop = heapq.heappop(heap)
        middle = end[k]
        if not middle or middle >= len(piece) or end[middle] != stop:
            continue  # one of the two has been joined since
        end[k], end[middle] = stop, 0
        if stop < len(piece):
            before[stop] = k
            if (pair := piece[k:end[stop]]) in ranks:
                heapq.heappush(heap, (ranks[pair], k, end[stop]))
        if before[k] >= 0 and (pair := piece[before[k]:stop]) in ranks:
            heapq.heappush(heap, (ranks[pair], before[k], stop))
    out, k = [], 0
    while k < len(piece):
        out.append(ranks[piece[k:end[k]]])
        k = end[k]
    return out


def remembered(encode: Callable[[bytes], list[int]]) -> Callable[[bytes], bytes]:
    """``encode`` with a bounded memory; ids as little-endian 32-bit numbers."""
    known: dict[bytes, bytes] = {}

    def ids(piece: bytes) -> bytes:
        found = known.get(piece)
        if found is None:
            if len(known) >= CACHED:
                known.clear()
            found = np.array(encode(piece), "<u4").tobytes()
            if len(piece) < 64:
                known[piece] = found
        return found

    return ids


def _encode(batches: Iterable[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    table = ranks.value
    ids = remembered(lambda piece: merged(piece, table))
    length = np.zeros(max(table.values(), default=0) + 1, np.int64)
    length[list(table.values())] = [len(t) for t in table]
    for batch in words.by_size(batches, "text", TOGETHER):
        data, offsets = words.flat(batch.column("text"))
        starts, raw = piece_starts(data, offsets), data.tobytes()
        bounds = starts.tolist() + [len(raw)]
        found = [ids(raw[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        edges = np.searchsorted(starts, offsets).tolist()
        tokens = [b"".join(found[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        ends = [np.cumsum(length[np.frombuffer(t, "<u4")]).astype("<u8").tobytes() for t in tokens]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.binary()), pa.array(ends, pa.binary())],
                                         names=[*batch.schema.names, "ids", "ends"])


def _decode(batches: Iterable[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Copy the bytes of all tokens of a document to their places at once."""
    tokens = sorted(ranks.value, key=ranks.value.get)
    where = np.zeros(max(ranks.value.values(), default=0) + 1, np.int64)
    where[sorted(ranks.value.values())] = np.cumsum([0, *map(len, tokens)])[:-1]
    table = np.frombuffer(b"".join(tokens), np.uint8)
    for batch in words.by_size(batches, "ends", 8 * TOGETHER):
        texts = []
        for ids, ends in zip(batch.column("ids").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            ends = np.frombuffer(ends, "<u8").astype(np.int64)
            length = np.diff(ends, prepend=0)
            shift = np.repeat(where[np.frombuffer(ids, "<u4")] - (ends - length), length)
            texts.append(table[np.arange(len(shift)) + shift].tobytes())
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of ``docs`` (any columns, with ``text string``).

    Replaces ``text`` by ``ids``, little-endian unsigned 32-bit numbers, and
    ``ends``, 64-bit numbers: how many bytes of the text each token and those
    before it cover. A null or empty text has no ids. Other columns stay, but
    for an older ``ids`` or ``ends``.
    """
    docs = docs.drop("ids", "ends")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_encode, ranks=shared), f"{fields}, ids binary, ends binary").drop("text")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes (``decoded``) that ``ids`` and ``ends`` stand for."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(partial(_decode, ranks=shared), f"{fields}, decoded binary")


def token_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, how many tokens it has and digests of its ids and of what
    they decode to. The ranks come from ``byte_bpe_multi_50k.tiktoken`` in the
    folder TOKENIZER_DIR unless a path is given."""
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = encoded(documents(spark, folder).select("doc_id", "text"), ranks)
    return decoded(tokens, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
