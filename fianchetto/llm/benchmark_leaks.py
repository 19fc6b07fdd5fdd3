"""Passages of evaluation benchmarks in training text, some words changed.

A mask names word positions of a short stretch and leaves out others. Words at
the masked positions are hashed together, so a changed word in a gap does no
harm. The two masks below hit every stretch of 13 words that agrees with a
benchmark in at least 11: wherever two changed words stand, one mask fits
between them. They also hit whole items of 9 to 12 words with one changed.
Hits are joined by hash, and the words around each are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm.scratch import documents, staged

MASKS = ((0, 1, 2, 3, 7, 8), (0, 1, 3, 4, 5, 6))
STRETCH = 13
CHANGED = 2
ONE_CHANGED = 9  # words in the shortest item that is found with a changed word
BROADCAST_ROWS = 1 << 20  # of masked benchmark hashes, about 30 MB


def text_key() -> Column:
    """Tells rows apart that share an id, or have none, by their text."""
    return F.xxhash64("doc_id", "text")


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words; ASCII signs only separate words."""
    found = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(found, ""), lambda word: F.xxhash64(word))


def _masked(hashes: str, lengths: list[int]) -> Column:
    """One hash per mask and place, each mask as an array. The masks of whole
    short items, of so many words in ``lengths``, have no gaps."""
    return F.array(*[F.expr(f"transform(sequence(1, greatest(size({hashes}) - {length - 1}, 1)), i -> xxhash64(slice({hashes}, i, {length})))")
                     for length in lengths], *[
        F.expr(f"transform(sequence(1, greatest(size({hashes}) - {max(mask)}, 1)), i -> xxhash64({number}, "
               + ", ".join(f"get({hashes}, i + {offset - 1})" for offset in mask) + "))")
        for number, mask in enumerate(MASKS)])


def _places(table: DataFrame, keep: list[str], place: str, lengths: list[int]) -> DataFrame:
    """``hash`` and ``place`` of every masked stretch, next to ``keep``."""
    fewest = min([1 + min(map(max, MASKS)), *lengths])
    return (table.where(F.size("hashes") >= fewest).select(*keep, F.explode(_masked("hashes", lengths)).alias("each"))
            .select(*keep, F.posexplode("each").alias(place, "hash")))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 4) -> DataFrame:
    """Which texts of ``docs`` (``doc_id long, text string``) hold passages of
    which items of ``benchmark`` (``item_id long, text string``).

    A passage is a stretch of 13 words at the same distance in both texts of
    which at most 2 differ, a whole item of 9 to 12 words of which at most 1
    differs, or one of ``shortest`` to 8 words, none changed. Items with fewer
    words are too common as phrases and are not sought.
    Returns ``doc_id, key, item_id, n_equal`` once per text and item: the most
    words that agree at one distance. ``key`` tells texts apart that share an
    id. Null and empty texts hold nothing. Repeated rows give one result.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("key"))
    items = staged(benchmark.where("item_id is not null and text is not null").select("item_id", word_hashes(F.col("text")).alias("hashes"))
                   .where(F.size("hashes") >= shortest).distinct(), "benchmark-words")
    short = items.where(F.size("hashes") <= min(map(max, MASKS))).select(F.size("hashes").alias("length")).distinct()
    lengths = sorted(row["length"] for row in short.collect() if row["length"])
    seeds = _places(items, ["item_id"], "in_item", lengths).distinct()
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    hits = staged(_places(docs.select("key", word_hashes(F.col("text")).alias("hashes")), ["key"], "in_text", lengths).join(seeds, "hash")
                  .select("key", "item_id", (F.col("in_text") - F.col("in_item")).alias("shift")).distinct(), "hits")
    texts = (docs.join(hits.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
             .select("doc_id", "key", word_hashes(F.col("text")).alias("words")))
    compared = hits.join(texts, "key").join(items, "item_id").withColumn("same", F.expr(
        "transform(hashes, (word, i) -> if(i + shift < 0, 0, int(coalesce(word = get(words, i + shift), false))))"))
    stretch = F.expr(f"least(size(hashes), {STRETCH})")
    best = F.expr(f"""array_max(transform(sequence(1, greatest(size(same) - {STRETCH - 1}, 1)),
                      i -> aggregate(slice(same, i, {STRETCH}), 0, (total, x) -> total + x)))""")
    allowed = F.when(F.size("hashes") >= STRETCH, F.lit(CHANGED)).when(F.size("hashes") >= ONE_CHANGED, 1).otherwise(0)
    return (compared.where(best >= stretch - allowed)
            .select("doc_id", "key", "item_id", F.expr("aggregate(same, 0, (total, x) -> total + x)").alias("n_equal"))
            .groupBy("doc_id", "key", "item_id").agg(F.max("n_equal").alias("n_equal")))


def leaking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items concerned."""
    found = leaked_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.groupBy("doc_id").agg(
        F.concat_ws(",", F.transform(F.sort_array(F.collect_set("item_id")), lambda item: item.cast("string"))).alias("items"),
        F.max("n_equal").alias("longest_match"))
