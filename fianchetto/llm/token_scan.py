"""Token counts of documents in flat files that hold nothing but token ids.

The files have no index: documents follow each other, each closed by an end
identifier. Blocks of the files are searched for it side by side. A document
may reach over blocks, so a running scan over the blocks' summaries (how many
ends, and where the last one was) gives each block what came before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import documents, staged
from fianchetto.llm.token_store import text_encoder, tokenizer_definition
from fianchetto.session import new_run_dir

END = 50256
FILE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20


def id_type(definition: str, end: int) -> str:
    """The smaller of two number types that holds every id of a tokenizer and
    ``end``: 16 bits, or 32."""
    from tokenizers import Tokenizer

    highest = max([end, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()])
    return "<u2" if highest < 1 << 16 else "<u4"


def _write(batches: Iterable[pa.RecordBatch], folder: str, definition: Broadcast, end: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Append ids to files of bounded size; report each finished file."""
    encode, last = text_encoder(definition.value), np.array([end], kind).tobytes()
    store, path = fs.FileSystem.from_uri(folder)
    out, name, size, ids = None, None, 0, []

    def finished():
        out.close()
        return pa.RecordBatch.from_pydict({"file": [name], "n_bytes": pa.array([size], pa.int64()),
                                           "doc_ids": pa.array([ids], pa.list_(pa.int64()))})

    for batch in words.by_size(batches, "text"):
        if out is None:
            name, size, ids = f"{uuid.uuid4().hex}.bin", 0, []
            store.create_dir(path, recursive=True)
            out = store.open_output_stream(f"{path}/{name}")
        for found in encode(batch.column("text")):
            size += out.write(np.frombuffer(found, "<u4").astype(kind).tobytes() + last)
        ids += batch.column("doc_id").to_pylist()
        if size >= FILE_BYTES:
            yield finished()
            out = None
    if out:
        yield finished()


def write_flat_tokens(docs: DataFrame, folder: str, definition: str, end: int = END) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id long``, ``text string``) to flat
    files of little-endian numbers (see ``id_type``) under the URI ``folder``,
    which all machines must reach.

    Returns ``file, n_bytes, doc_ids``. Files have names of their own, so a
    task that runs twice leaves a file that the result does not list. A null
    or empty text is just ``end``. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_write, folder=folder, definition=shared, end=end, kind=id_type(definition, end)),
        "file string, n_bytes long, doc_ids array<long>"), "flat-files")


def _search(batches: Iterable[pa.RecordBatch], folder: str, end: int, size: int, kind: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for block in batch.to_pylist():
            with store.open_input_file(f"{path}/{block['file']}") as source:
                ids = np.frombuffer(source.read_at(size, block["block"] * size), kind)
            found = np.flatnonzero(ids == end) + block["block"] * (size // ids.itemsize)
            yield pa.RecordBatch.from_pydict({
                "file": [block["file"]], "block": pa.array([block["block"]], pa.int64()), "ends": pa.array([found], pa.list_(pa.int64()))})


def scan_documents(files: DataFrame, folder: str, kind: str, end: int = END, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every document of flat token files (``file string, n_bytes long``)
    of numbers of the given ``kind``.

    Returns ``file, document`` (its number in the file, from 0), ``start``
    (its first id's place in the file) and ``n_tokens`` with the end
    identifier. Ids after the last end identifier are no document. Repeated
    rows count once; files without a name or size are skipped.
    """
    blocks = (files.select("file", "n_bytes").where("file is not null and n_bytes > 0").distinct()
              .select("file", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_bytes") - 1) / block_bytes))).alias("block")))
    found = staged(blocks.repartition("file", "block").mapInArrow(
        partial(_search, folder=folder, end=end, size=block_bytes, kind=kind), "file string, block long, ends array<long>"), "ends")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("end_before"))
    each = found.join(carried, ["file", "block"]).select(
        "file", "documents_before", F.posexplode(F.arrays_zip(
            F.col("ends").alias("stop"),
            F.concat(F.array("end_before"), F.expr("slice(ends, 1, greatest(size(ends) - 1, 0))")).alias("previous"))).alias("k", "at"))
    return each.where("at.stop is not null").select(
        "file", (F.col("documents_before") + F.col("k")).alias("document"), (F.col("at.previous") + 1).alias("start"),
        (F.col("at.stop") - F.col("at.previous")).alias("n_tokens"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI; without a scheme it is on the cluster's default file
    system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri if "://" in uri else uri.replace(":", "://", 1)


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as flat token files, then find each one's place and
    length by searching the files alone."""
    path = qualified(spark, new_run_dir(spark, "flat-tokens"))
    definition = tokenizer_definition(tokenizer)
    files = write_flat_tokens(documents(spark, folder), path, definition)
    ids = files.select("file", F.posexplode("doc_ids").alias("document", "doc_id"))
    return scan_documents(files, path, id_type(definition, END)).join(ids, ["file", "document"]).select("doc_id", "file", "start", "n_tokens")
