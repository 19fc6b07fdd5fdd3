import hashlib
import itertools
import os
import random
import re

import numpy as np

from fianchetto.llm.personal_data import FEATURES, KINDS, _best, _lattice, _passages, document_personal_data, find_spans, fit, luhn, masked, pattern_spans, personal_data, span_chances


def plain(text):
    """The patterns as they are stated, over the whole text."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_same_as_stated():
    rng = random.Random(1)
    parts = ["a", "b.", "@", "@", ".", "-", " ", "+", "1", "25", "300", "(", ")", "é", "0000255", "4111 1111 1111 1111", "a@b.c", "1.2.3.4", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert sorted(pattern_spans(text)) == sorted(plain(text)), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert pattern_spans("1" * 300000 + "a" * 300000) == []


def test_best_and_chances_same_as_all_segmentations():
    rng = np.random.default_rng(2)
    text = "12 a@b.c 3.4.5.6 7"
    table = _lattice(text, next(iter(_passages(text))))
    weights = rng.normal(size=(len(KINDS), FEATURES))

    def every(a):
        if a == len(table):
            yield []
            return
        for rest in every(a + 1):
            yield rest
        for size, kind in itertools.product(range(1, min(4, len(table) - a) + 1), range(len(KINDS))):
            for rest in every(a + size):
                yield [(kind, a, size), *rest]

    def score(spans):
        return sum(table[a, size - 1] @ weights[kind] for kind, a, size in spans)

    paths = list(every(0))
    total = sum(np.exp(score(p)) for p in paths)
    assert _best(table, weights) == max(paths, key=score)
    chance = span_chances(table, weights)
    for kind, a, size in {s for p in paths for s in p}:
        assert np.isclose(chance[a, size - 1, kind], sum(np.exp(score(p)) for p in paths if (kind, a, size) in p) / total)


def invented(rng):
    """Invented personal data and harmless numbers, made up for this test."""
    return rng.choice([f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}", f"x{rng.randrange(99)}@mail.example.com",
                       f"10.{rng.randrange(255)}.0.{rng.randrange(255)}", "4111 1111 1111 1111", f"in {rng.randrange(2100)}", f"{rng.randrange(99)} of them"])


def test_adds_numbers_without_plus_and_spares_clean_text(spark):
    rng = random.Random(3)
    weights = fit([f"call {invented(rng)} now and {invented(rng)} then" for _ in range(300)])
    base, added = find_spans("call (123) 555-0199 today", weights)
    assert base == [] and added == [("phone", 5, 19)]
    assert find_spans("In 1987 there were 12 of 40, or 30 %.", weights) == ([], [])
    rows = [(1, "é mail a@b.cd."), (None, None), (2, ""), (2, ""), (3, "word " * 100000 + "1.2.3.4")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, base_spans string")
    found = sorted((r["doc_id"] or 0, [tuple(s) for s in r["base_spans"]], r["added_spans"]) for r in personal_data(docs, weights).collect())
    assert found == [(0, [], []), (1, [("email", 7, 13)], []), (2, [], []), (2, [], []), (3, [("ip", 500000, 500007)], [])]
    assert {r["text"] for r in masked(docs, weights).where("doc_id < 3 or doc_id is null").collect()} == {"é mail <email>.", None, ""}
    assert personal_data(docs.where("false"), weights).collect() == []
    assert fit([]).shape == (len(KINDS), FEATURES)


def test_numbers_of_many_words_are_found_whole():
    rng = random.Random(5)
    weights = fit([f"call {invented(rng)} now and {invented(rng)} then" for _ in range(300)])
    # Made-up numbers.
    for number in ("06 12 34 56 78", "12 34 56 78 90 12 34 5", "5 5 5 0 1 2 3 4 5 6"):
        text = f"call {number} today"
        assert find_spans(text, weights) == ([], [("phone", 5, 5 + len(number))]), number


def test_long_lists_of_numbers_are_found_whole():
    rng = random.Random(6)
    weights = fit([f"call {invented(rng)} now and {invented(rng)} then" for _ in range(300)])
    lines = [f"555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}" for _ in range(800)]  # made-up numbers
    text = "\n".join(lines)
    assert [text[start:end] for _, start, end in find_spans(text, weights)[1]] == lines


def test_report_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in document_personal_data(spark, folder).collect():
        base = sorted(plain(texts[row["doc_id"]]), key=lambda s: (KINDS.index(s[0]), s[1]))
        joined = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in base) for kind in KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row["spans"].split(",")) | {""}


def test_whole_spans_are_judged():
    """The number is made up; the signs inside are more than any real one has."""
    tables = [_lattice(text, next(_passages(text))) for text in (f"020{'-' * n}7946 0958" for n in (1, 5000))]
    assert np.array_equal(tables[0], tables[1], equal_nan=True)
