"""Personal data in text: fixed patterns, and a semi-Markov random field.

The patterns find what is written as expected. The field judges whole spans of
up to 19 words by features of the span (its digits, signs, checksum, shape and
digits beside it) and picks the best set of spans that do not overlap, boundaries and
kinds together. It is learned from what the patterns find, partly with the
usual signs taken away, so that it also finds a phone number without its ``+``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import distinct_texts, documents

KINDS = ("email", "ip", "card", "phone")
DIGITS = 19  # in the longest number sought, a card's
LONGEST = DIGITS  # words in a span: each digit may stand alone
BLOCK = 1024  # words whose spans are described at a time
FEATURES = 15
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its start: later starts end alike.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NEAR = re.compile(r"\S*[0-9@]\S*")


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    double = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in double)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers as usually written;
    leftmost matches of each kind, checked, in code points."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            found.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Words around digits and ``@``: where a span can be."""
    held: list[tuple[int, int]] = []
    for match in NEAR.finditer(text):
        if held and match.start() - held[-1][1] > 1:
            yield held
            held = []
        start, end = match.span()
        while end > start + 1 and text[end - 1] in ".,;:!?*#$%&|\"'":
            end -= 1
        held.append((start, end))
    if held:
        yield held


def _describe(span: str, n_words: int, beside: int) -> list[float]:
    """Features of a whole span; ``beside`` counts its neighbours with digits
    on the same line."""
    digits = _digits(span)
    count, letters = len(digits), sum(c.isalpha() for c in span)
    return [1.0, float("@" in span), float(span[0] == "+"), float(span[0] in "(+"), float(8 <= count <= 15), float(16 <= count <= 19),
            float(16 <= count <= 19 and luhn(digits)), float(span.count(".") == 3 and 4 <= count <= 12 and not letters), float(letters > 0 and "@" not in span),
            float(count < 7), float(n_words > 1), float("-" in span or "(" in span), float(n_words > 1 and not count), float(count > DIGITS), float(beside)]


def _lattice(text: str, passage: list[tuple[int, int]]) -> np.ndarray:
    """Features by first word and length of each span. NaN beyond the end, for
    several words with more digits than any number sought, and over a line
    break if one line has the digits of a number, but for two halves of a card."""
    n = len(passage)
    digits = [len(_digits(text[start:end])) for start, end in passage]
    breaks = [False, *(text[a[1]:b[0]] == "\n" for a, b in zip(passage, passage[1:], strict=False))]
    joined = [False, *(digits[k - 1] > 0 < digits[k] and not breaks[k] for k in range(1, n)), False]
    table = np.full((n, min(LONGEST, n), FEATURES), np.nan)
    widest = 1
    for a in range(n):
        total = line = most = 0
        for b in range(a, min(a + LONGEST, n)):
            total, line = total + digits[b], digits[b] + (0 if breaks[b] else line)
            most = max(most, line)
            if b > a and total > DIGITS:
                break
            span, beside = text[passage[a][0]:passage[b][1]], joined[a] + joined[b + 1]
            if most >= 8 and "\n" in span and (beside or total < 16 or not luhn(_digits(span))):
                continue
            table[a, b - a] = _describe(span, b - a + 1, beside)
            widest = max(widest, b - a + 1)
    return table[:, :widest].copy()


def _scores(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.nan_to_num(table @ weights.T, nan=-1e9)


def _blocks(text: str, passage: list[tuple[int, int]]) -> Iterator[np.ndarray]:
    """The lattice of a passage of any length in blocks, the last one first.
    Each is made with the words that its spans reach or stand beside."""
    for low in reversed(range(0, len(passage), BLOCK)):
        before = min(low, 1)
        yield _lattice(text, passage[low - before:low + BLOCK + LONGEST])[before:before + BLOCK]


def _best_of_blocks(tables: Iterable[np.ndarray], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best spans (kind, first word, words) that do not overlap, over all
    blocks, the last one first; a word outside any scores 0."""
    value, choice = [0.0], []  # from the last word on
    for table in tables:
        score = _scores(table, weights)
        for a in range(len(table) - 1, -1, -1):
            best, chosen = value[-1], None
            for size in range(min(table.shape[1], len(value))):
                kind = int(score[a, size].argmax())
                if (total := score[a, size, kind] + value[-1 - size]) > best:
                    best, chosen = total, (kind, size + 1)
            value.append(best)
            choice.append(chosen)
    choice.reverse()
    out, a = [], 0
    while a < len(choice):
        if choice[a]:
            out.append((choice[a][0], a, choice[a][1]))
        a += choice[a][1] if choice[a] else 1
    return out


def _best(table: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best spans of a passage in one block."""
    return _best_of_blocks([table], weights)


def span_chances(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all sets of spans."""
    score, n = _scores(table, weights), len(table)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    every = np.logaddexp.reduce(score, axis=2)
    for a in range(n):
        ahead[a + 1] = np.logaddexp(ahead[a + 1], ahead[a])
        for size in range(min(table.shape[1], n - a)):
            ahead[a + size + 1] = np.logaddexp(ahead[a + size + 1], ahead[a] + every[a, size])
    for a in range(n - 1, -1, -1):
        behind[a] = np.logaddexp.reduce([behind[a + 1], *(every[a, size] + behind[a + size + 1] for size in range(min(table.shape[1], n - a)))])
    chance = np.zeros_like(score)
    for size in range(table.shape[1]):
        a = np.arange(n - size)
        chance[a, size] = np.exp(ahead[a][:, None] + score[a, size] + behind[a + size + 1][:, None] - ahead[n])
    return chance


def fit(texts: list[str], passes: int = 20, rate: float = 0.3) -> np.ndarray:
    """Weights (kinds x features) of highest likelihood for the spans that the
    patterns find; every passage with a phone number is also learned without
    the plus and country code. All zero but for a bar where nothing is found."""
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        for passage in _passages(text):
            truth, table = {}, _lattice(text, passage)
            for kind, start, end in spans:
                inside = [k for k, (a, b) in enumerate(passage) if a < end and b > start]
                if (inside and len(inside) <= table.shape[1] and passage[inside[0]][0] == start
                        and not np.isnan(table[inside[0], len(inside) - 1, 0])):
                    truth[KINDS.index(kind), inside[0], len(inside)] = None
            examples.append((table, list(truth)))
            if len(truth) == 1 and (only := next(iter(truth)))[0] == KINDS.index("phone") and only[2] > 2 and only[1] == 0:
                examples.append((_lattice(text, passage[1:]), [(only[0], 0, only[2] - 1)]))
    weights = np.zeros((len(KINDS), FEATURES))
    weights[:, 0] = -4
    squares = np.full(weights.shape, 1e-6)
    for _ in range(passes):
        for part in range(0, len(examples), 100):
            change = -0.01 * weights
            for table, truth in examples[part:part + 100]:
                change -= np.einsum("ask,asf->kf", span_chances(table, weights), np.nan_to_num(table))
                for kind, a, size in truth:
                    change[kind] += table[a, size - 1]
            squares += change ** 2
            weights += rate * change / np.sqrt(squares)
    return weights


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the field adds beside them."""
    base = pattern_spans(text)
    taken, added = sorted((a, b) for _, a, b in base), []
    starts = [a for a, _ in taken]
    highest = np.maximum.accumulate([b for _, b in taken]) if taken else []
    for passage in _passages(text):
        for kind, first, size in _best_of_blocks(_blocks(text, passage), weights):
            start, end = passage[first][0], passage[first + size - 1][1]
            before = int(np.searchsorted(starts, end))
            if not before or highest[before - 1] <= start:
                added.append((KINDS[kind], start, end))
    return base, added


def _find(batches: Iterable[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in words.by_size(batches, "text"):
        text = batch.column("text")
        near = pc.fill_null(pc.match_substring_regex(text, "[0-9@]"), False).to_pylist()
        rows = [find_spans(text[k].as_py(), weights.value) if near[k] else ([], []) for k in range(len(batch))]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def column(part, rows=rows, kind=kind):
            return pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in
                              sorted(row[part], key=lambda s: (KINDS.index(s[0]), s[1]))] for row in rows], kind)

        yield pa.RecordBatch.from_arrays([*batch.columns, column(0), column(1)], names=[*batch.schema.names, "base_spans", "added_spans"])


def fit_personal_data(docs: DataFrame, rows: int = 1000) -> np.ndarray:
    """Fit on at most ``rows`` different texts with digits or ``@``, those
    that hash lowest."""
    sample = distinct_texts(docs.where(F.col("text").rlike("[0-9@]")), rows)
    return fit([row["text"] for row in sample.toLocalIterator()])


def personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (any columns, with
    ``text string``).

    Adds ``base_spans`` (by the patterns) and ``added_spans`` (by the field,
    beside those), arrays of ``kind, start, end`` in code points, end
    exclusive, by kind and start. Null and empty texts have none. Older columns
    of these names are replaced.
    """
    docs = docs.drop("base_spans", "added_spans")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    span = "array<struct<kind: string, start: int, end: int>>"
    return docs.mapInArrow(partial(_find, weights=shared), f"{fields}, base_spans {span}, added_spans {span}")


def _mask(batches: Iterable[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in _find(batches, weights):
        place, texts = batch.schema.names.index("text"), []
        *columns, base, added = batch.columns
        for text, known, more in zip(columns[place].to_pylist(), base.to_pylist(), added.to_pylist(), strict=True):
            out, at = [], 0
            for span in sorted(known + more, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    out += [text[at:span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            texts.append("".join([*out, text[at:]]) if out else text)
        columns[place] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-2])


def masked(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its
    kind, as in ``<email>``; spans that overlap become one, the first's."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return docs.mapInArrow(partial(_mask, weights=shared), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, counted and located."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = personal_data(docs, fit_personal_data(docs))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(F.concat("base_spans", "added_spans"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"), joined(every).alias("spans"))
