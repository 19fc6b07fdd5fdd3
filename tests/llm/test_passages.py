import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from fianchetto.llm import passages, words
from fianchetto.llm.passages import without_repeated_passages

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    """Every window of every text against a table of all earlier windows."""
    seen, out = {}, {}
    texts = {i: WORD.findall(t or "") for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - length + 1):
            seen.setdefault(tuple(texts[i][k:k + length]), (i, k))
    for i, found in texts.items():
        gone = set()
        for k in range(len(found) - length + 1):
            if seen[tuple(found[k:k + length])] != (i, k):
                gone.update(range(k, k + length))
        out[i] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    return out


def result(spark, rows, length, bits=22):
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string").repartition(5)
    return sorted(((r["doc_id"], (r["text"], r["n_words"], r["n_removed"]))
                   for r in without_repeated_passages(frame, length, bits).collect()), key=str)


def test_same_as_brute_force(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abéc") + str(rng.randrange(9)) for _ in range(30)) for _ in range(6)]
    rows = [(i, " \n".join(rng.choice(passages)[rng.randrange(20):] for _ in range(rng.randrange(6)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "again " * 3000), (205, rows[3][1])]
    assert result(spark, rows, 8) == sorted(brute_force(rows, 8).items(), key=str)


def test_overfull_sketch_loses_nothing(spark):
    """With the fewest cells almost every window is estimated repeated."""
    rng = random.Random(6)
    rows = [(i, " ".join(str(rng.randrange(60000)) for _ in range(3000))) for i in range(40)]
    rows += [(i + 100, rows[i][1][50:9000]) for i in range(20)]
    assert result(spark, rows, 5) == sorted(brute_force(rows, 5).items(), key=str)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f"
    rows = [(None, text), (4, text), (4, text), (7, text)]
    assert result(spark, rows, 3) == sorted([(None, (text, 6, 0)), (4, (text, 6, 0)), (4, (text, 6, 0)), (7, ("", 6, 6))], key=str)


def test_different_texts_under_one_id(spark):
    found = dict((text, removed) for _, (text, _, removed) in result(spark, [(1, "a b c d e f g h"), (1, "x y z"), (1, None), (2, "x y z")], 3))
    assert found == {"a b c d e f g h": 0, "x y z": 0, "": 3}


def test_empty_table(spark):
    assert result(spark, [], 3) == []


def test_windows_are_grouped_in_the_order_of_the_text():
    batch = pa.RecordBatch.from_pydict({"doc_id": [5, 3], "text": [" ".join(map(str, range(50))), " ".join(map(str, range(90, 130)))]})
    everything = SimpleNamespace(value=np.full((passages.ROWS, 1 << 19), 255, np.uint8))
    found = pa.Table.from_batches(passages._candidates([batch], everything, 20, 22)).to_pydict()
    assert found["doc_id"] == [5] * 31 + [3] * 21 and found["start"] == [*range(31), *range(21)]


def test_freed_memory_is_given_back_after_each_batch(monkeypatch):
    given = []
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given.append(1)))
    batch = pa.RecordBatch.from_pydict({"text": ["a b", "c", "d e f"]})
    assert [part.num_rows for part in words.by_size([batch, batch], "text", 4)] == [2, 1, 2, 1] and len(given) == 2
