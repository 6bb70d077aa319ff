"""Document quality from supervised subword embeddings.

Every word, and every run of three or four characters in it, has a learned
vector found by its hash. One more learned vector stands for a word that repeats
the word before it, whichever that is. A document is the average of all these
vectors and a softmax layer turns it into class probabilities. Training is stochastic gradient
descent in numpy over a bounded sample of labelled documents (see
``ROWS_PER_CLASS``).

The output layer is linear, so a fitted model needs only each hash bucket's
share in the class scores; scoring adds these up for each distinct word once.

Defined results: null and empty texts have the score of the output layer's bias
alone; texts of any length count whole; rows are scored one by one, so repeated
rows get equal scores; without labelled rows of both classes every score is the
share of label 1. Language, source and id are never inputs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .chunk_cache import ChunkCache, slices
from .labelled_sample import class_shares, labelled_sample

#: Labelled documents of each class that training uses at most.
ROWS_PER_CLASS = 2000
BUCKETS = 1 << 17
DIMENSIONS = 8
GRAM_LENGTHS = (3, 4)
#: The unit of a word that repeats its predecessor, and how many units each such word counts for.
REPEAT, REPEAT_UNITS = BUCKETS, 5
EPOCHS = 8
LEARNING_RATE = 0.5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_units(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and their character runs, and for each the number of its word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    buckets = [np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))]
    owners = [np.arange(len(words))]
    for n in GRAM_LENGTHS:
        inside = word[:len(word) - n + 1] == word[n - 1:]
        mixed = np.full(len(inside), n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ codes[k:k + len(inside)]) * _MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
        buckets.append(mixed[inside])
        owners.append(word[:len(inside)][inside])
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


class SubwordModel:
    """What each hash bucket adds to the score of label 1 over label 0, and the bias."""

    def __init__(self, bucket_scores: np.ndarray, bias: float):
        self.bucket_scores, self.bias = bucket_scores.astype(np.float32), bias
        self.digest = zlib.crc32(self.bucket_scores.tobytes(), int(bias * 1e6) & 0xFFFFFFFF)


def fit(texts: list[str], labels: np.ndarray, share: float) -> SubwordModel:
    """Train on labelled texts; ``share`` of label 1 sets how likely it is before a text is seen."""
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(BUCKETS + 1), prior)
    rows = []
    for text in texts:
        words = text.split() or [""]
        repeats = sum(map(str.__eq__, words, words[1:]))
        buckets, counts = np.unique(np.append(word_units(words)[0], np.full(REPEAT_UNITS * repeats, REPEAT)),
                                    return_counts=True)
        rows.append((buckets, (counts / counts.sum()).astype(np.float32)[:, None]))
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    weight = 0.5 / np.array([np.mean(labels == 0), np.mean(labels == 1)])
    steps = EPOCHS * len(rows)
    for step, k in enumerate(np.concatenate([random.permutation(len(rows)) for _ in range(EPOCHS)])):
        rate = LEARNING_RATE * (1 - step / steps) * weight[labels[k]]
        buckets, parts = rows[k]
        document = (vectors[buckets] * parts).sum(axis=0)
        scores = document @ output + bias
        wrong = np.exp(scores - scores.max())
        wrong /= wrong.sum()
        wrong[labels[k]] -= 1
        back = output @ wrong
        output -= rate * np.outer(document, wrong)
        bias -= rate * wrong
        # A document holds each of its units with a small part, so their step is scaled up by the number of units.
        vectors[buckets] -= rate * min(len(buckets), 100) * parts * back
    difference = output[:, 1] - output[:, 0]
    return SubwordModel(vectors @ difference, float(bias[1] - bias[0]) + prior)


class _WordScores(ChunkCache):
    """The summed bucket scores and the number of units of each distinct word."""

    def __init__(self, model: SubwordModel):
        self.model = model
        super().__init__(str.split)

    def clear(self) -> None:
        super().clear()
        self.sums, self.units = np.empty(0), np.empty(0)

    def add(self, chunks: list[str]) -> None:
        buckets, word = word_units(chunks)
        sums = np.bincount(word, self.model.bucket_scores[buckets], len(chunks))
        self.sums = np.concatenate([self.sums, sums])
        self.units = np.concatenate([self.units, np.bincount(word, minlength=len(chunks))])

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for each text."""
        row, counts = self.number(texts)
        text = np.repeat(np.arange(len(texts)), counts)
        again = text[1:][(row[1:] == row[:-1]) & (text[1:] == text[:-1])]
        repeats = REPEAT_UNITS * np.bincount(again, minlength=len(texts))
        units = np.bincount(text, self.units[row], len(texts)) + repeats
        sums = np.bincount(text, self.sums[row], len(texts)) + repeats * float(self.model.bucket_scores[REPEAT])
        mean = sums / np.maximum(units, 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.model.bias, -500, 500)))


_SCORERS: dict[int, _WordScores] = {}


def scorer(model: SubwordModel) -> Callable[[list[str]], np.ndarray]:
    """The process's scorer of a model; the tasks of a worker share its cache."""
    if model.digest not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[model.digest] = _WordScores(model)
    return _SCORERS[model.digest].score


def score_column(text: Column, model: SubwordModel) -> Column:
    """The probability of label 1 of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values, score_texts = texts.fillna("").tolist(), scorer(model)
        parts = [score_texts(values[a:b]) for a, b in slices(values)]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0))
    return score(text)


def train(documents: DataFrame, labels: DataFrame, usable: Column, label_column: str = "quality") -> SubwordModel:
    """Fit on the labelled documents that ``usable`` (over ``doc_id``) admits."""
    sample = labelled_sample(documents, labels, label_column, usable, ROWS_PER_CLASS)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64), class_shares(labels, label_column, usable))
