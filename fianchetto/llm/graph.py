"""Connected components of a link table, without gathering any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.llm.scratch import staged


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a long, b long``); the
    component is the smallest id reachable.

    Each pass merges every id into its smallest neighbour (or keeps it, if it
    is smaller), follows such merges up to eight steps, and drops links that
    became loops. A star is gone after two passes and a chain shrinks eightfold,
    so there are few. Only minima are needed, which combine before the shuffle:
    an id with very many links costs no more than others.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    merged = None
    while not links.isEmpty():
        into = staged(links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
                      .select(F.col("a").alias("id"), F.least("a", "b").alias("to")), "merges")
        for _ in range(3):
            into = into.join(into.select(F.col("id").alias("to"), F.col("to").alias("next")), "to").select("id", F.col("next").alias("to"))
        into = staged(into, "merges")
        links = staged(links.join(into.select(F.col("id").alias("a"), F.col("to").alias("a_to")), "a")
                       .join(into.select(F.col("id").alias("b"), F.col("to").alias("b_to")), "b")
                       .where("a_to <> b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
        merged = into if merged is None else (
            merged.join(into.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
            .select("id", F.coalesce("next", "to").alias("to")))
    if merged is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    merged = staged(merged, "merged")
    return merged.join(merged.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component")
