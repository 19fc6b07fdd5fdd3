"""Token ids of a public tokenizer in ORC files, in document order.

ORC keeps the ids run-length encoded in stripes that tasks can read apart.
Row indexes hold the range of ``doc_id`` per few rows, Bloom filters its
values: a lookup skips the stripes that cannot hold the document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import documents, staged
from fianchetto.session import new_run_dir

END = 2
SCHEMA = "doc_id long, tokens array<int>"
CACHED = 1 << 20
TOGETHER = 1000  # new parts that go to the tokenizer as one text
# By byte: 2 for white space, 1 for the first bytes of the characters that are
# white space beyond ASCII, else 0.
WHITE = np.zeros(256, np.uint8)
WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = 1
WHITE[[32, *range(9, 14)]] = 2


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which texts can be cut without changing their ids: around a
    single white-space byte between words. Its space begins the next part, as
    in the tokenizer's own pieces; other white space is a part."""
    kind = np.full(len(data) + 2, 2, np.uint8)
    kind[1:-1] = WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    single = (kind[1:-1] == 2) & (kind[:-2] != 2) & (kind[2:] == 0) & ~edge[:-1] & ~edge[1:]
    edge[:-1] |= single
    edge[1:] |= single & (data != 32)
    return np.flatnonzero(edge[:-1])


def _joinable(part: bytes) -> bool:
    """Whether a part is a space and a word, so that others can stand around."""
    return len(part) > 1 and part[0] == 32 and WHITE[part[1]] == 0 and WHITE[part[-1]] != 2


def _values(column: pa.Array) -> bytes:
    """The values of a whole binary column behind each other."""
    values = column.buffers()[2]
    return values.to_pybytes() if values else b""


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to their ids (little-endian, 32 bits) by the
    byte-level tokenizer that the JSON text defines. Parts seen before are not
    encoded again. Special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    length = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        length[number] = len(token)  # one character for each byte
    known: dict[bytes, bytes] = {}

    def learn(parts: list[bytes]) -> None:
        spaced, rest = [], []
        for part in parts:
            (spaced if _joinable(part) else rest).append(part)
        groups = [spaced[k:k + TOGETHER] for k in range(0, len(spaced), TOGETHER)] + [[part] for part in rest]
        found = tokenizer.encode_batch_fast([b"".join(group).decode() for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            tokens = np.array(encoding.ids, "<u4")
            stops = np.searchsorted(np.cumsum(length[tokens]), np.cumsum([len(part) for part in group])) + 1
            raw, at = tokens.tobytes(), 0
            for part, stop in zip(group, (4 * stops).tolist(), strict=True):
                known[part] = raw[at:stop]
                at = stop

    def ids(texts: pa.Array) -> list[bytes]:
        data, offsets = words.flat(texts)
        starts = _part_starts(data, offsets)
        # Arrow finds the different parts of the batch; Python sees each of them once.
        bounds = np.append(starts, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        stops, text = np.cumsum(np.append(0, pc.binary_length(parts.dictionary).to_numpy())).tolist(), _values(parts.dictionary)
        different = [text[a:b] for a, b in zip(stops, stops[1:], strict=False)]
        if len(known) > CACHED:
            known.clear()
        found = list(map(known.get, different))
        new = [k for k, tokens in enumerate(found) if tokens is None]
        learn([different[k] for k in new])
        for k in new:
            found[k] = known[different[k]]
        tokens = pa.array(found, pa.large_binary()).take(parts.indices)
        ends = np.cumsum(np.append(0, pc.binary_length(tokens).to_numpy()))
        raw = _values(tokens)
        edges = ends[np.searchsorted(starts, offsets)].tolist()
        return [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    return ids


def _tokens(batches: Iterable[pa.RecordBatch], definition: Broadcast, end: int) -> Iterator[pa.RecordBatch]:
    encode, last = text_encoder(definition.value), np.array([end], "<u4").tobytes()
    for batch in words.by_size(batches, "text"):
        found = [ids + last for ids in encode(batch.column("text"))]
        edges = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "tokens": pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(found), "<i4")))})


def write_tokens(docs: DataFrame, path: str, definition: str, end: int = END) -> None:
    """Write the ids of every text of ``docs`` (``doc_id long``, ``text
    string``), each followed by ``end``, to ORC files under ``path``.

    Rows are in ascending ``doc_id`` order over all files, null ids first. A
    null or empty text is just ``end``; repeated rows are written as often as
    they occur. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(partial(_tokens, definition=shared, end=end), SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.row.index.stride", 1000).option("orc.stripe.size", 16 << 20).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, tokens``; filters on ``doc_id`` reach the stripes' indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        edges = np.cumsum([0, *tokens.value_lengths().to_pylist()])
        ids = tokens.flatten().to_numpy().astype("<u4").tobytes()
        yield pa.RecordBatch.from_pydict({
            "file": batch.column("file"), "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(edges)),
            "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(edges, edges[1:], strict=False)], pa.int64())})


def token_layout(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files its place in the whole sequence of ids
    (``start``), its number of ids and their checksum.

    Running sums stay within a file; one row per file carries the sums over.
    Rows with equal ids stand in the order of their length and checksum.
    """
    rows = staged(read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
                  .mapInArrow(_checksums, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-checksums")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Ranges of ids do not overlap; only null ids share a file, the first.
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
             .withColumn("base", F.coalesce(F.sum("total").over(before.orderBy("first", "file")), F.lit(0))))
    inside = before.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files.select("file", "base"), "file")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file: ``byte_bpe_50k.json`` in the
    folder TOKENIZER_DIR unless a path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as text:
        return text.read()


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents and report each document's place,
    length and checksum as read back from the files."""
    path = new_run_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path, tokenizer_definition(tokenizer))
    return token_layout(spark, path)
