"""Conversation turns in order, however many a conversation has."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import staged

ORDER = ("turn", "role", "head", "hash")
HEAD = 40  # characters of a text that order turns of one number


def ordered(conversations: DataFrame, empty: str = "") -> DataFrame:
    """``conv_id, turn, role, text`` of ``conversations``, with ``empty`` for
    null roles and texts, and the columns ``head`` and ``hash``.

    Turns stand in the order of ORDER, nulls first. The last three columns
    only tell apart turns of one number: by role, by how the text starts, and
    by its hash. Rows without a ``conv_id`` are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(empty))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role"), F.lit(empty)).alias("role"), text.alias("text"),
        F.substring(text, 1, HEAD).alias("head"), F.xxhash64(text).alias("hash"))


def _running(batches: Iterable[pa.RecordBatch], marks: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    last, count, held = None, 0, dict.fromkeys(marks, np.int64(0))
    for batch in batches:
        if batch.num_rows == 0:
            continue
        conv = batch.column("conv_id").to_numpy()
        first = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(conv))))
        goes_on = (run == 0) & (conv[0] == last)
        place = np.arange(len(conv)) - first[run] + np.where(goes_on, count, 0)
        columns = [pa.array(place)]
        for mark in marks:
            total = np.bitwise_xor.accumulate(batch.column(mark).to_numpy())
            before = np.concatenate([[np.int64(0)], total])[first]
            total = total ^ before[run] ^ np.where(goes_on, held[mark], 0)
            held[mark] = total[-1]
            columns.append(pa.array(total))
        last, count = conv[-1], place[-1] + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "place", *(f"{mark}_so_far" for mark in marks)])


def placed(rows: DataFrame, by: Iterable[str], marks: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` (with ``conv_id long``, never null) and each one's ``place`` in
    its conversation, from 0, in the order of the columns ``by``.

    For every ``long`` column in ``marks`` there is also ``<mark>_so_far``: all
    marks of the conversation up to this row, combined by exclusive or.

    Rows are dealt to tasks by sorted ranges, which may cut a conversation.
    Each task numbers its own rows; what a conversation had before, in other
    tasks, is added afterwards from one row per task.
    """
    added = ["place", *(f"{mark}_so_far" for mark in marks)]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    numbered = staged(rows.repartitionByRange("conv_id", *by).sortWithinPartitions("conv_id", *by)
                      .mapInArrow(lambda batches: _running(batches, marks), f"{fields}, {', '.join(f'{name} long' for name in added)}")
                      .withColumn("part", F.spark_partition_id()), "turns-in-order")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a task can have rows in earlier ones.
    carried = (numbered.groupBy("conv_id", "part").agg(F.count("*").alias("place"), *[F.bit_xor(mark).alias(f"{mark}_so_far") for mark in marks])
               .select("conv_id", "part", F.sum("place").over(before).alias("place_before"),
                       *[F.bit_xor(name).over(before).alias(f"{name}_before") for name in added[1:]])
               .where("place_before is not null"))
    out = numbered.join(F.broadcast(carried), ["conv_id", "part"], "left")
    return out.select(
        *rows.columns, (F.col("place") + F.coalesce("place_before", F.lit(0))).alias("place"),
        *[F.col(name).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in added[1:]])


def groups(batches: Iterable[pa.RecordBatch], text: str, *keys: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows of sorted batches by their ``keys``, one row at a time; at most a
    megabyte of the column ``text`` is held, or a single longer one."""
    rows = (row for batch in words.by_size(batches, text) for row in batch.to_pylist())
    return groupby(rows, lambda row: tuple(row[key] for key in keys))


def batched(rows: Iterable[dict], schema: pa.Schema, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, each with about ``limit`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(value) for value in row.values() if isinstance(value, str))
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
