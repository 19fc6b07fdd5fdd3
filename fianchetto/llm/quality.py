"""Quality filter by a learned decision list over text statistics.

Rules are found one after another on labelled documents. Each grows by the
threshold that best separates poor texts from good ones, loses conditions that
do not hold up on rows kept aside, and takes the documents it covers out of the
next rule's sight. The result is read from top to bottom and runs as one Spark
expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import documents, low_hashes, staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")
# What rules may test: statistics that do not depend on a text's length, and
# the length itself.
MEASURES = {
    "words": "n_words",
    "word length": "word_chars / n_words",
    "symbols per word": "n_symbols / n_words",
    "share of repeated lines": "n_dup_lines / n_lines",
    "share of words in repeated windows": "n_repeat_words / n_words",
    "capitals per character": "n_capitals / word_chars",
    "digits per character": "n_digits / word_chars",
    "exclamation and question marks per word": "n_marks / n_words",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: np.ndarray) -> np.ndarray:
        values = table[:, list(MEASURES).index(self.measure)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.coalesce(F.expr(f"try_divide({MEASURES[self.measure].replace(' / ', ', ')})")
                           if "/" in MEASURES[self.measure] else F.col(MEASURES[self.measure]).cast("double"), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


def _again(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By place: whether the same hash stands earlier in the text, and
    whether it stands anywhere else in it."""
    order = np.argsort(hashes, kind="stable")
    same = (np.diff(hashes[order]) == 0) & (np.diff(text[order]) == 0)
    earlier, twice = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return earlier, twice


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.by_size(batches, "text"):
        data, offsets = words.flat(batch.column("text"))
        starts, ends, first = words.spans(data, offsets)

        def total(mask, edges):
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[edges])

        hashes = words.rolling(data, starts, ends, words.BASES[0])
        at = words.windows(hashes, first, 3)
        repeated = at[_again(words.rolling(hashes, at, at + 3, words.BASES[1]), words.owner(first, at))[1]]
        covered = np.zeros(len(hashes), bool)
        for k in range(3):
            covered[repeated + k] = True
        white = (data == 32) | (data - np.uint8(9) < 5)
        line = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
        line = line[line < len(data)]
        stop = np.append(line[1:], len(data))[:len(line)]
        stop -= data[stop - 1] == 10
        filled = total(~white, np.append(line, len(data))) > 0
        line, stop = line[filled], stop[filled]
        text = np.searchsorted(offsets, line, side="right") - 1
        copies = _again(words.rolling(data, line, stop, words.BASES[0]), text)[0]
        columns = {
            "n_words": np.diff(first), "word_chars": total(~white & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": total(np.isin(data, list(b"#*$%&|<>")), offsets),
            "n_dup_lines": np.bincount(text[copies], minlength=len(batch)), "n_repeat_words": total(covered, first),
            "n_lines": np.bincount(text, minlength=len(batch)), "n_capitals": total(data - np.uint8(65) < 26, offsets),
            "n_digits": total(data - np.uint8(48) < 10, offsets), "n_marks": total((data == 33) | (data == 63), offsets)}
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{name: pa.array(columns[name].astype(np.int64)) for name in COUNTS}})


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts in COUNTS for every row of ``docs`` (``doc_id
    long, text string``). All are 0 for a null or empty text. A line counts if
    it has a word. Other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _statistics, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


def _gain(good: np.ndarray, bad: np.ndarray, all_good: int, all_bad: int) -> np.ndarray:
    """How much purer in poor texts, times how many of them stay."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(bad > 0, bad * (np.log2(bad / (bad + good)) - np.log2(all_bad / (all_bad + all_good))), 0)


def _grown(table: np.ndarray, poor: np.ndarray, most: int) -> list[Condition]:
    rule, left = [], np.ones(len(table), bool)
    while len(rule) < most and (left & ~poor).any() and (left & poor).any():
        best = (1e-9, None)
        for k, name in enumerate(MEASURES):
            values, is_poor = table[left, k], poor[left]
            order = np.argsort(values, kind="stable")
            values, bad = values[order], np.cumsum(is_poor[order])
            good = np.arange(1, len(values) + 1) - bad
            cuts = np.flatnonzero(np.diff(values))
            for above in (False, True):
                b, g = (bad[-1] - bad[cuts], good[-1] - good[cuts]) if above else (bad[cuts], good[cuts])
                gain = _gain(g, b, good[-1], bad[-1])
                if len(gain) and gain.max() > best[0]:
                    cut = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((values[cut] + values[cut + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        left &= best[1].holds(table)
    return rule


def _covers(rule: list[Condition], table: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), bool), *(c.holds(table) for c in rule)])


def learn_rules(table: np.ndarray, poor: np.ndarray, precision: float = 0.9, conditions: int = 4) -> list[list[Condition]]:
    """Sequential covering. Every third row is kept aside to prune a rule and
    to accept it, if ``precision`` of what it covers there is poor."""
    rules, aside = [], np.arange(len(table)) % 3 == 2
    left = np.ones(len(table), bool)
    while (left & poor & ~aside).any():
        rule = _grown(table[left & ~aside], poor[left & ~aside], conditions)
        check, truth = table[left & aside], poor[left & aside]

        def worth(part):
            found = truth[_covers(part, check)]
            return (2 * found.sum() - len(found)) / max(len(found), 1), found.sum()

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        found = truth[_covers(rule, check)]
        if not rule or not len(found) or found.mean() < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, table)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for texts to keep: the first rule that holds says no."""
    out = None
    for rule in rules:
        every = rule[0].column()
        for condition in rule[1:]:
            every &= condition.column()
        out = F.when(every, F.lit(False)) if out is None else out.when(every, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def fit_rules(statistics: DataFrame, labels: DataFrame, rows: int = 20000) -> list[list[Condition]]:
    """Learn from at most ``rows`` labelled documents, those whose ids hash
    lowest. ``labels`` has ``doc_id`` and ``quality``: 0 for poor, 1 for good;
    rows without either are skipped. No labels give no rules."""
    measures = [F.coalesce(F.expr(f"try_divide({m.replace(' / ', ', ')})") if "/" in m else F.col(m).cast("double"), F.lit(0.0)).alias(f"m{k}")
                for k, m in enumerate(MEASURES.values())]
    labelled = staged(statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                      .withColumn("hash", F.xxhash64("doc_id")), "labelled-statistics")
    sample = (labelled.where(low_hashes("hash", F.lit(labelled.count()), rows))
              .orderBy("hash", "doc_id", "quality", *COUNTS).limit(rows).select(*measures, "quality").toPandas())
    return learn_rules(sample.drop(columns="quality").to_numpy(float), sample["quality"].to_numpy() == 0)


def quality_verdicts(docs: DataFrame, labels: DataFrame, rows: int = 20000) -> DataFrame:
    """Statistics of every text, ``base_failed`` (under 50 words, or over half
    of them in repeated three-word windows) and ``kept``: neither that nor
    caught by a learned rule. One row per row of ``docs``."""
    counted = staged(text_statistics(docs), "text-statistics")
    rules = fit_rules(counted, labels, rows)
    return (counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on."""
    return quality_verdicts(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept")
