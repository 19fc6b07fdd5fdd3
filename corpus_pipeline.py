"""From landed documents to token ids, in stages that each write a table.

``run(spark, folder)`` reads the folder's ``documents`` table; every stage
works on all that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import benchmark_leaks, byte_pairs, languages, near_duplicates, personal_data
from fianchetto.llm.scratch import documents, staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter, and texts in which no language has half
    of the words. A missing ``lang`` is filled in. Null and empty texts go."""
    found = languages.word_languages(docs.select(*COLUMNS), languages.fit_languages(docs))
    return found.where("language <> 'und' and score >= 0.5").withColumn("lang", F.coalesce("lang", "language")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group at 80 % similarity of five-word
    shingles, and every document without an id; repeated rows go."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    docs = docs.select(*COLUMNS)
    return (docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")
            .unionByName(docs.where("doc_id is null")).select(*COLUMNS))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    leaked = benchmark_leaks.leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("key").distinct()
    return docs.withColumn("key", benchmark_leaks.text_key()).join(leaked, "key", "left_anti").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; all documents stay."""
    found = personal_data.masked(docs.select(*COLUMNS), personal_data.fit_personal_data(docs))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    given = docs.select(*COLUMNS, F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("given"))
    tokens = byte_pairs.decoded(byte_pairs.encoded(given, ranks), ranks)
    return tokens.select("doc_id", "lang", "source", "n_chars", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                         (F.xxhash64("decoded") == F.col("given")).alias("decodes"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data masking", without_personal_data),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
