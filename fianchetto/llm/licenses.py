"""License notices in text, by phrases and by similarity to known notices.

Each line is a set of words, and so are the words around each line break, for
notices that are wrapped. Such a block carries a notice if it holds nine tenths
of the notice's words. Only texts that hold as many anywhere are cut into
blocks. Sets are ordered by how rare their words are in these blocks; a block
that qualifies must then share one of the first few words, which few blocks do,
and the places of the shared word in both sets bound how many more they can
share.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm.benchmark_leaks import text_key
from fianchetto.llm.scratch import documents, staged

# Phrases whose words stand behind each other, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences of public license notices, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu lesser general public license version 3": "lgpl-3",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the creative commons attribution 4 0 international license": "cc-by",
    "licensed under the creative commons attribution sharealike 4 0 international license": "cc-by-sa",
}
CONTAINED = 90  # per cent of a notice's words that a block must hold


def _spaced(text: Column) -> Column:
    """Lower-case words with a space on either side; lines stay apart."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.regexp_replace(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "), F.lit(" "))


def _words(spaced: Column) -> Column:
    """How many words a spaced text has."""
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long")


def _split(text: Column, between: str = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+") -> Column:
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(low, between)


def _around_breaks(text: Column, reach: int) -> Column:
    """The ``reach`` words before and after each line break, other breaks left
    out: a notice of so many words stands whole around any break in it."""
    marked = F.array_remove(_split(F.replace(text, F.lit("\n"), F.lit(" \n ")), r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"), "")

    def around(marked: Column) -> Column:
        places = F.array_compact(F.transform(marked, lambda word, i: F.when(word == "\n", i)))
        before = F.array_distinct(F.transform(places, lambda place, breaks: place - breaks))
        # Held in an array of one, the words are not made again for each break.
        return F.flatten(F.transform(F.array(F.array_remove(marked, "\n")), lambda found: F.transform(
            before, lambda n: F.slice(found, F.greatest(n - reach, F.lit(0)) + 1, F.least(n, F.lit(reach)) + reach))))

    return F.flatten(F.transform(F.array(marked), around))


def similar_blocks(docs: DataFrame, notices: dict[str, str] = NOTICES, percent: int = CONTAINED) -> DataFrame:
    """Every block of ``docs`` (``key long, text string``) that holds at least
    ``percent`` per cent of the distinct words of a notice. Blocks are the
    lines, and the words around each line break.

    Returns ``key, block, label, share`` for every such notice, except where
    another one shares the same words with the block and more, as a notice of
    the LGPL does with the GPL's, or the same words and is held more fully, as
    the GPL's own notice is. Null texts have no blocks.
    """
    spark = docs.sparkSession
    sets = {notice: set(notice.split()) for notice in notices}
    vocabulary = sorted(set().union(*sets.values()))
    needed = {notice: ceil(len(found) * percent / 100) for notice, found in sets.items()}

    def known(found: Column) -> Column:
        return F.array_intersect(F.array(*map(F.lit, vocabulary)), found)

    def enough(held: Column) -> Column:
        return reduce(or_, [F.size(F.array_intersect(F.array(*map(F.lit, sorted(found))), held)) >= needed[notice] for notice, found in sets.items()])

    longest = max(len(notice.split()) for notice in notices)
    each = F.concat(F.transform(F.split("text", "\n"), lambda line: known(_split(line))),
                    F.transform(_around_breaks(F.col("text"), longest), known))
    blocks = staged(docs.where(F.exists(F.array(known(_split(F.col("text")))), enough)).select("key", F.posexplode(each).alias("block", "words"))
                    .where(F.size("words") >= min(needed.values())), "license-blocks")
    counts = {row["word"]: row["count"] for row in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rows = [(number, notices[notice], [word for word in order if word in sets[notice]], needed[notice])
            for number, notice in enumerate(notices)]
    wanted = spark.createDataFrame(rows, "notice int, label string, notice_words array<string>, needed int")
    prefixes = wanted.select("*", F.posexplode(F.expr("slice(notice_words, 1, size(notice_words) - needed + 1)")).alias("in_notice", "word"))
    found = blocks.select("key", "block", F.array_intersect(F.array(*map(F.lit, order)), "words").alias("words"))
    pairs = found.select("*", F.posexplode("words").alias("in_block", "word")).join(F.broadcast(prefixes), "word").where(
        (F.size("words") >= F.col("needed"))
        # Words before the shared one in either set are not shared, or it would not be the first.
        & (F.least(F.size("words") - F.col("in_block"), F.size("notice_words") - F.col("in_notice")) + F.col("in_notice") >= F.col("needed")))
    exact = (pairs.withColumn("common", F.array_intersect("words", "notice_words")).where(F.size("common") >= F.col("needed"))
             .groupBy("key", "block").agg(F.collect_set(F.struct("label", "common", F.size("notice_words").alias("size"))).alias("found")))
    whole = F.expr("""filter(found, one -> not exists(found, other ->
                      size(array_except(one.common, other.common)) = 0
                      and (size(other.common) > size(one.common) or other.size < one.size)))""")
    return exact.select("key", "block", F.explode(whole).alias("one")).select(
        "key", "block", "one.label", (F.size("one.common") / F.col("one.size")).alias("share"))


def license_notices(docs: DataFrame) -> DataFrame:
    """License labels of ``docs`` (``doc_id long, text string``).

    Returns per row ``doc_id, n_words``, the number of phrases (``n_base``)
    with the first words of the first and last one, ``base_labels``, ``labels``
    (those of similar blocks too) and ``score``: 1 for a phrase, else the
    largest share of a notice in a block, 0 without any. Null and empty texts
    have no words. Repeated rows get equal results. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("key"))
    blocks = similar_blocks(docs).groupBy("key").agg(F.collect_set("label").alias("similar"), F.max("share").alias("share"))
    spaced = F.col("spaced")
    counts, firsts, lasts, labels = [], [], [], []
    text = docs.select("doc_id", "key", _spaced(F.col("text")).alias("spaced"))
    # A separator at either end leaves an empty word there.
    text = text.withColumn("spaced", F.regexp_replace(F.regexp_replace("spaced", "^ {2,}", " "), " {2,}$", " "))
    text = text.withColumn("n_words", F.when(F.trim("spaced") == "", F.lit(0)).otherwise((_words(spaced) / 2).cast("long")))
    for phrase, label in PHRASES.items():
        wrapped = " " + phrase.replace(" ", "  ") + " "
        count = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(wrapped), F.lit("")))) / len(wrapped)).cast("long")
        counts.append(count)
        found = spaced.contains(wrapped)
        firsts.append(F.when(found, (_words(F.substring_index(spaced, wrapped, 1)) / 2).cast("long")))
        lasts.append(F.when(found, F.col("n_words") - len(phrase.split()) - (_words(F.substring_index(spaced, wrapped, -1)) / 2).cast("long")))
        labels.append(F.when(found, F.lit(label)))
    based = text.select(
        "doc_id", "key", "n_words", sum(counts[1:], counts[0]).alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"))
    return based.join(blocks, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", F.array_sort(F.array_distinct("base"))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("base", F.coalesce("similar", F.array().cast("array<string>"))))).alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return license_notices(documents(spark, folder))
