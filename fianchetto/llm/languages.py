"""The language of every word, by a linear-chain conditional random field.

A word speaks for a language through its ends, its three-byte sequences and
itself; learned transitions let neighbours speak for each other, so that a
passage in a second language is told from a stray loan word. Forward and
backward sums give the probability of each language at each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.llm import words
from fianchetto.llm.scratch import distinct_texts, documents

SLOTS = 1 << 16  # weights per language
CHAIN = 48  # words in a training sequence
TOGETHER = 100_000  # words that are described at a time


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # slots x languages
    moves: np.ndarray  # from language x to language


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each word's affixes and of itself (words x 5), and slots of
    three-byte sequences with the word that each belongs to."""
    def slot(a, b, kind):
        return ((words.rolling(data, a, b, words.BASES[0]) + np.uint64(kind * 0x9E3779B9)) % np.uint64(SLOTS)).astype(np.int64)

    fixed = np.stack([slot(starts, ends, 0)] + [
        slot(*((starts, np.minimum(starts + size, ends)) if kind < 3 else (np.maximum(ends - size, starts), ends)), kind)
        for kind, size in ((1, 2), (2, 4), (3, 2), (4, 4))], axis=1)
    count = np.maximum(ends - starts - 2, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + starts[word]
    wide = data.astype(np.int64)
    code = (wide[at] << 16 | wide[at + 1] << 8 | wide[at + 2]) * 2654435761 % (1 << 32) % SLOTS
    return fixed, code, word


def _evidence(features: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    fixed, code, word = features
    score = sum(weights[fixed[:, k]] for k in range(fixed.shape[1]))
    for language in range(weights.shape[1]):
        score[:, language] += np.bincount(word, weights=weights[code, language], minlength=len(fixed))
    return score


def _chances(score: np.ndarray, first: np.ndarray, moves: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
    """Probability of each language at each word. Texts advance together,
    longest first, one word at a time. The expected number of moves from each
    language to each, in all texts, is added to ``expected``."""
    score = np.exp(score - score.max(axis=1, keepdims=True)) + 1e-30
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), side="left")
    move, ahead, behind = np.exp(moves), np.empty_like(score), np.ones_like(score)
    for step, count in enumerate(active):
        at = begin[:count] + step
        now = score[at] if step == 0 else (ahead[at - 1] @ move) * score[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(active) - 1, 0, -1):
        at = begin[:active[step]] + step
        rest = behind[at] * score[at]
        now = rest @ move.T
        if expected is not None:
            expected += move * (ahead[at - 1].T @ (rest / (ahead[at - 1] * now).sum(axis=1, keepdims=True)))
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], passes: int = 2, rate: float = 0.3) -> Model:
    """Maximum likelihood by adaptive gradient steps.

    Training sequences are runs of words from texts of different languages set
    behind each other, so that transitions are learned from text that switches.
    """
    languages = sorted(set(labels))
    model = Model(languages, np.zeros((SLOTS, len(languages))), np.zeros((len(languages), len(languages))))
    if not languages:
        return model
    rng = np.random.default_rng(0)
    data, offsets = words.flat(pa.array(texts, pa.string()))
    data = words.lower_ascii(data)
    starts, ends, first = words.spans(data, offsets)
    truth = np.repeat([languages.index(label) for label in labels], np.diff(first))
    runs = np.arange(0, len(starts), CHAIN // 3)
    squares, move_squares = np.full(model.weights.shape, 1e-6), np.full(model.moves.shape, 1e-6)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(runs), max(1, len(runs) // 900)):
            at = np.concatenate([np.arange(r, min(r + CHAIN // 3, len(starts))) for r in part])
            edges = np.append(np.arange(0, len(at), CHAIN), len(at))
            features = _features(data, starts[at], ends[at])
            score = _evidence(features, model.weights)
            expected = np.zeros_like(model.moves)
            chance = _chances(score, edges, model.moves, expected)
            wrong = -chance
            wrong[np.arange(len(at)), truth[at]] += 1
            slots = np.concatenate([features[0].T.ravel(), features[1]])
            owners = np.concatenate([np.tile(np.arange(len(at)), features[0].shape[1]), features[2]])
            change = np.stack([np.bincount(slots, wrong[owners, k], SLOTS) for k in range(len(languages))], axis=1)
            squares += change ** 2
            model.weights[:] += rate * change / np.sqrt(squares)
            inner = np.setdiff1d(np.arange(1, len(at)), edges)
            seen = np.zeros_like(model.moves)
            np.add.at(seen, (truth[at][inner - 1], truth[at][inner]), 1)
            move_squares += (seen - expected) ** 2
            model.moves[:] += rate * (seen - expected) / np.sqrt(move_squares)
    return Model(languages, model.weights.astype(np.float32), model.moves)


def _label(batches: Iterable[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    known = model.value
    for batch in words.by_size(batches, "text"):
        data, offsets = words.flat(batch.column("text"))
        data = words.lower_ascii(data)
        starts, ends, first = words.spans(data, offsets)
        score = np.concatenate([np.zeros((0, len(known.languages)))] + [
            _evidence(_features(data[a[0]:b[-1]], a - a[0], b - a[0]), known.weights)
            for a, b in ((starts[k:k + TOGETHER], ends[k:k + TOGETHER]) for k in range(0, len(starts), TOGETHER))])
        chance = _chances(score, first, known.moves)
        total = np.diff(np.concatenate([np.zeros((1, len(known.languages))), np.cumsum(chance, axis=0)])[first], axis=0)
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        best = chance.argmax(axis=1)
        turn = np.ones(len(best), bool)
        turn[1:] = np.diff(best) != 0
        turn[first[:-1][np.diff(first) > 0]] = True
        runs = np.flatnonzero(turn)
        names = pa.array(known.languages, pa.string())
        edges = np.searchsorted(runs, first).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            *batch.columns, names.take(pa.array(share.argmax(axis=1))), pa.array(share.max(axis=1).clip(0, 1)),
            pa.ListArray.from_arrays(pa.array(edges), pa.array((runs - first[words.owner(first, runs)]).astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(edges), names.take(pa.array(best[runs])))],
            names=[*batch.schema.names, "language", "score", "run_starts", "run_languages"])


def fit_languages(docs: DataFrame, rows: int = 250) -> Model:
    """Fit on labelled texts (``text, lang``): at most ``rows`` different ones
    of each language, so that rare languages are learned too."""
    sample = distinct_texts(docs.where("text is not null and lang is not null"), rows, "lang").toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def word_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Languages of the words of every text of ``docs`` (any columns, with
    ``text string``).

    Adds ``language`` (the one with the most expected words), ``score`` (its
    share of the words, 0 to 1) and runs of words of one language:
    ``run_starts`` (word numbers from 0) and ``run_languages``. A text that is
    null or has no letter is ``und`` with score 0. Older columns of these names
    are replaced.
    """
    added = ["language", "score", "run_starts", "run_languages"]
    docs = docs.drop(*added)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    if model.languages:
        shared = docs.sparkSession.sparkContext.broadcast(model)
        out = docs.mapInArrow(partial(_label, model=shared), f"{fields}, language string, score double, run_starts array<int>, run_languages array<string>")
    else:
        out = docs.selectExpr("*", "'und' language", "0d score", "cast(array() as array<int>) run_starts", "cast(array() as array<string>) run_languages")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({"language": F.when(letters, F.col("language")).otherwise("und"),
                            "score": F.when(letters, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document. Documents whose id's checksum
    leaves 2 modulo 4 are held out from training."""
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.where("not held_out"))
    return word_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), "score")
