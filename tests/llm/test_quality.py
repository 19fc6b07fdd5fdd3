import os
import random
import re

import numpy as np

from fianchetto.llm.quality import COUNTS, MEASURES, _covers, learn_rules, quality_verdicts, text_statistics

WORD = re.compile("[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 2000 else set(windows)
    covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_same_as_brute_force(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é#", "ccc", " ", " ", "\n", "\n", "\t", "|", "A b c\n", "x y z ", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "\n", "x\n\nx", "x\nx \nx", "same words " * 40000]
    rows = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    for row in text_statistics(rows).collect():
        assert tuple(row[c] for c in COUNTS[:5]) == counts(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(1)
    table = rng.random((6000, len(MEASURES)))
    poor = (table[:, 2] > 0.7) & (table[:, 5] <= 0.4)
    rules = learn_rules(table, poor)
    found = np.logical_or.reduce([_covers(rule, table) for rule in rules])
    assert len(rules) <= 3 and (found == poor).mean() > 0.99
    assert learn_rules(table[:0], poor[:0]) == [] and learn_rules(table, poor & False) == []


def test_labelled_documents_held_out(spark):
    """Rules learned on a part of the labels agree with the others."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    found = quality_verdicts(docs, labels.where("doc_id % 4 <> 2")).join(labels.where("doc_id % 4 = 2"), "doc_id").where("not base_failed")
    good, poor = found.where("quality = 1"), found.where("quality = 0")
    assert good.where("kept").count() > 0.97 * good.count()
    assert poor.where("not kept").count() > 0.7 * poor.count()


def test_null_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "word " * 60), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    assert sorted((r["n_words"], r["kept"]) for r in quality_verdicts(docs, labels).collect()) == [(0, False), (1, False), (60, False)]
    assert quality_verdicts(docs.where("false"), labels).collect() == []
