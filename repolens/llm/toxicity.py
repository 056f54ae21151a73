"""Toxicity of documents and sentences, learnt from document labels alone.

Multiple-instance learning: a document is toxic if at least one of its sentences is. A
sentence's probability comes from its words and their beginnings, which inflected
forms share (a logistic model with few non-zero weights); the document's is the noisy-or of its sentences,
``1 - prod(1 - p)``. Training fits the document probabilities to the labels, which
teaches the word weights, and these then point out the offending sentences.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repolens.llm.batches import text_groups
from repolens.llm.labels import labelled_sample
from repolens.llm.logistic import sigmoid

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*|[.!?]+")
_WORD = re.compile(r"\w+")
_BEGINNINGS = (3, 5)  # characters
_MAX_WORDS = 400_000  # remembered per task process
OFFENSES = "array<struct<start: int, end: int, score: double>>"
_OFFENSES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in _BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and beginnings (only those that matter) and a sentence's log-odds without any."""

    weights: dict[str, float]
    constant: float
    words: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def _word(self, word: str) -> float:
        total = self.words.get(word)
        if total is None:
            if len(self.words) > _MAX_WORDS:
                self.words.clear()
            total = self.words[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return total

    def score(self, text: str, offending: float = 0.5) -> tuple[float, list[dict]]:
        """The document's probability, and the sentences that reach ``offending``: character span and score."""
        clean, found, usual = 1.0, [], 1 - _probability(self.constant)
        for match in _SENTENCE.finditer(text):
            odds = sum(map(self._word, set(_WORD.findall(match[0].lower()))))
            if not odds:
                clean *= usual
                continue
            p = _probability(self.constant + odds)
            clean *= 1 - p
            if p >= offending:
                found.append({"start": match.start(), "end": match.end(), "score": p})
        return 1 - clean, found


def _probability(odds: float) -> float:
    return 1 / (1 + math.exp(-max(min(odds, 35.0), -35.0)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_chars: int = 20_000, min_docs: int = 5
) -> ToxicityModel:
    """Train on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not). At most ``max_rows`` whole texts of
    at most ``max_chars`` characters are used, both kinds with the same total weight. Words and
    beginnings in fewer than ``min_docs`` of them are not learnt.
    Without texts of both kinds every sentence gets a probability near zero.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, max_chars)
    marks = np.array([mark for _, mark in sample])
    if len(set(marks.tolist())) < 2:
        return ToxicityModel({}, -12.0)
    bags = [[set(_WORD.findall(s.lower())) for s in _SENTENCE.findall(text)] or [set()] for text, _ in sample]
    spread = Counter(f for bag in bags for f in {f for word in set().union(*bag) for f in _features(word)})
    number = {word: i for i, word in enumerate(sorted(w for w, n in spread.items() if n >= min_docs))}
    first = np.cumsum([0, *(len(bag) for bag in bags)])[:-1]  # each document's first sentence
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    numbers = {w: [number[f] for f in _features(w) if f in number] for bag in bags for w in set().union(*bag)}
    rows, cols = array("i"), array("i")
    for i, words in enumerate(s for bag in bags for s in bag):
        for word in words:
            cols.extend(numbers[word])
            rows.extend([i] * len(numbers[word]))
    rows, cols = np.frombuffer(rows, np.int32), np.frombuffer(cols, np.int32)
    emphasis = 0.5 / np.where(marks == 1, marks.sum(), len(marks) - marks.sum())
    weights, constant = _fit(rows, cols, len(number), first, owner, marks, emphasis)
    return ToxicityModel({w: float(weights[i]) for w, i in number.items() if weights[i]}, constant)


def _fit(rows, cols, n_words, first, owner, marks, emphasis, steps=200, rate=1.0, sparsity=1e-3):
    """Scaled gradient steps on the noisy-or likelihood; small weights are set to zero."""
    weights, constant = np.zeros(n_words), -6.0
    seen, seen_constant = np.full(n_words, 1e-8), 1e-8
    for _ in range(steps):
        p = sigmoid(constant + np.bincount(rows, weights[cols], len(owner)))
        stays_clean = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), first)
        whole = np.maximum(-np.expm1(stays_clean), 1e-12)
        # Raising a sentence's log-odds helps a toxic document by p (1 - P) / P and costs a clean one p.
        pull = emphasis * np.where(marks == 1, (1 - whole) / whole, -1.0)
        slope = p * pull[owner]
        step = np.bincount(cols, slope[rows], n_words)
        seen += step**2
        seen_constant += slope.sum() ** 2
        pace = rate / np.sqrt(seen)
        weights += pace * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        constant = min(constant + rate * slope.sum() / np.sqrt(seen_constant), -4.0)
    return weights, float(constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Score every whole text → ``(doc_id, score, offenses)``.

    ``offenses`` lists the sentences with a probability of at least ``offending``: first
    character, end, probability. Only the text is looked at; a NULL or empty text
    scores 0. Repeated rows and NULL ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a bounded vocabulary

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            found = [shared.value.score(text, offending) for text in texts]
            columns = [pa.array(keys, pa.int64()), pa.array([f[0] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([f[1] for f in found], _OFFENSES)], ["doc_id", "score", "offenses"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, score double, offenses {OFFENSES}")
