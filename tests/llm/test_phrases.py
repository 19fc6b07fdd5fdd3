import random
import re

from fianchetto.llm.benchmark_leaks import leaked_passages
from fianchetto.llm.licenses import CONTAINED, NOTICES, PHRASES, license_notices

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(texts, items):
    """Compares every text with every item at every distance."""
    out = {}
    for d, text in texts:
        for i, item in items:
            a, b = words((text or "").lower()), words(item)
            if len(b) < 7:
                continue
            most = 0
            for shift in range(-len(b), len(a) + 1):
                same = [0 <= k + shift < len(a) and a[k + shift] == w for k, w in enumerate(b)]
                near = max(sum(same[k:k + 13]) for k in range(max(1, len(b) - 12)))
                if near >= (11 if len(b) >= 13 else len(b) - (len(b) >= 9)):
                    most = max(most, sum(same))
            if most:
                out[d, i] = most
    return out


def test_changed_passages_are_found_as_by_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}é" for k in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 8, 9, 10, 12, 13, 20, 40])))) for i in range(25)]
    texts = []
    for d in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(0, 60))
        passage = words(rng.choice(items)[1])
        passage = passage[rng.randrange(3):] if rng.random() < .5 else passage
        for _ in range(rng.randrange(5)):
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
        at = rng.randrange(len(text) + 1)
        texts.append((d, ", ".join(text[:at] + [p.upper() for p in passage] + text[at:])))
    texts += [(500, None), (501, ""), (502, "..."), (None, items[5][1]), (503, texts[0][1] + " long" * 30000)]
    expected = leaks(texts, items)
    docs = spark.createDataFrame([(*t, 1) for t in texts * 2], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, items[0], (None, "x"), (90, None), (91, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_equal"] for r in leaked_passages(docs, bench).collect()}
    assert found == expected and len(found) > 60
    assert leaked_passages(docs.where("false"), bench).collect() == []
    assert leaked_passages(docs, bench.where("false")).collect() == []


def test_short_items_are_found_with_any_word_changed(spark):
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(9, 13)]
    texts = [(100 * n + k, "before " + item.replace(f"w{n}x{k} ", "other ") + " after") for n, item in items for k in range(n - 1)]
    found = leaked_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["n_equal"]) for r in found.collect()) == [(d, d // 100, d // 100 - 1) for d, _ in texts]


def test_items_of_few_words_are_found_unchanged(spark):
    items = spark.createDataFrame([(4, "w1 w2 w3 w4"), (6, "A b c D e f"), (3, "w1 w2 w3")], "item_id long, text string")
    texts = [(1, "w1 w2 w3 w4"), (2, "so a, b c d e f!"), (3, "a b c x e f w2 w3 w4"), (4, "w1 w2 w3"), (5, "W0 W1 W2 W3 W4 W5 W6 W7")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["n_equal"]) for r in leaked_passages(docs, items).collect()) == [(1, 4, 4), (2, 6, 6), (5, 4, 4)]
    assert {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs, items, shortest=1).collect()} == {(1, 4), (2, 6), (5, 4), (1, 3), (4, 3), (5, 3)}


def blocks(text):
    """Lines, and as many words on both sides of a line break as the longest notice has."""
    lines, reach = [words(line) for line in (text or "").split("\n")], max(len(n.split()) for n in NOTICES)
    yield from lines
    for k in range(1, len(lines)):
        yield sum(lines[:k], [])[-reach:] + sum(lines[k:], [])[:reach]


def licenses(text):
    found = words(text)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(found))
              if found[k:k + len(phrase.split())] == phrase.split()]
    base = {label for _, label in places}
    near, share = set(), 0
    for block in blocks(text):
        held = {n: set(n.split()) & set(block) for n in NOTICES}
        good = {n: c for n, c in held.items() if 100 * len(c) >= CONTAINED * len(set(n.split()))}
        own = [n for n, c in good.items() if not any(c < other or c == other and len(set(m.split())) < len(set(n.split())) for m, other in good.items())]
        near |= {NOTICES[n] for n in own}
        share = max([share, *(len(held[n]) / len(set(n.split())) for n in own)])
    starts = [k for k, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | near)), 1.0 if base else share)


def test_licenses_same_as_brute_force(spark):
    rng = random.Random(9)
    parts = [*NOTICES, *PHRASES, "Licensed under CC BY-NC 4.0.", "\n", "\n", "the", "été", "license", "!!", "Under The MIT License,"]
    texts = [rng.choice(["", " ", "...", "a"]) + " ".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(300)]
    for _ in range(200):  # notices with words left out
        notice = rng.choice(list(NOTICES)).split()
        del notice[rng.randrange(len(notice))]
        texts.append(" ".join(notice))
    texts += [None, "", "\n\n", "under the mit license " * 20000]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    for row in license_notices(rows).collect():
        assert tuple(row)[1:] == licenses(texts[row["doc_id"]]), texts[row["doc_id"]][:200]
    both = spark.createDataFrame([(None, "cc by nc"), (None, "x"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["labels"]) for r in license_notices(both).collect()) == [(0, ""), (0, "cc-by-nc"), (1, ""), (1, "")]
    assert license_notices(rows.where("false")).collect() == []


def test_wrapped_notices_are_found(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "mpl-2": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not",
        "apache-2": "Licensed\r\nunder the\r\n\r\nApache\r\nLicense\r\nVersion\r\n2.0",
        "": "Redistribution and use in source and binary forms\n" + "of other words " * 9 + "\nwith or without modification are permitted",
    }
    rows = spark.createDataFrame([(k, "Some words\nbefore.\n" + text) for k, text in enumerate(texts.values())], "doc_id long, text string")
    assert [r["labels"] for r in license_notices(rows).orderBy("doc_id").collect()] == list(texts)


def test_every_notice_of_a_line_is_found(spark):
    gpl, mpl = "Licensed under the GNU General Public License version 2", "subject to the terms of the Mozilla Public License, v. 2.0"
    texts = {"gpl-2,mpl-2": f"{gpl}, or {mpl}", "bsd,gpl-2,mpl-2": f"{mpl} {gpl} {list(NOTICES)[9]}",
             "lgpl-3": "Licensed under the GNU Lesser General Public License, version 3",
             "gpl-3": "Licensed under the GNU General Public License, version 3",
             "agpl-3": "Licensed under the GNU Affero General Public License, version 3"}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert [r["labels"] for r in license_notices(rows).orderBy("doc_id").collect()] == list(texts)
