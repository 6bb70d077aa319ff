"""Toxicity by a support vector machine over a gapped-subsequence string kernel.

Two terms are similar when they share subsequences of three letters; each gap
inside a subsequence lowers its weight. So "i.d.i.o.t", "idi0ot" and new endings
of a known insult stay close to it. The kernel is approximated with landmark
terms (Nystroem), which turns the machine into a linear one.

Training needs labelled sentences only, not marked words. A sentence is taken to
be as toxic as its worst term: terms that stand in many different contexts
within toxic sentences and hardly ever in clean ones are the positive examples,
and clean terms that a first fit finds toxic are added as negative ones for the
next. The two worst terms of a text give its score, by a logistic curve fitted
on sentences that the machine has not seen.

The landmarks' weights fold into one number for each three-letter subsequence, so
scoring a new term is a sum over its subsequences, done once for each distinct term.

Defined results: null and empty texts score as having no toxic term; whole texts
count, whatever their length; rows are scored one by one, so repeated rows get
equal scores; without toxic training examples every score is 0. Language, source
and id are never inputs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .chunk_cache import ChunkCache, slices
from .labelled_sample import labelled_sample

#: Labelled documents of each class that training uses at most.
ROWS_PER_CLASS = 3000
#: A subsequence of three letters may span this many characters; each character counts as a factor DECAY.
SPAN, DECAY = 7, 0.6
LANDMARKS = 192
#: Positive examples stand in at least this many contexts, this many times as often as in clean sentences.
LEAST_CONTEXTS, LEAST_RATIO = 3, 20
CLEAN_TERMS, ROUNDS = 6000, 3
REGULARISATION = 1e-3
#: Documents scored below this pass a filter.
TOXIC_SCORE = 0.3

_LETTERS = 64
_SPELLED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def split_terms(text: str) -> list[str]:
    """The lower-case words of a text, and runs of single characters joined to one term."""
    text = text.lower()
    return text.split() + [run.replace(" ", "") for run in _SPELLED_OUT.findall(text)]


def letter_codes(codes: np.ndarray) -> np.ndarray:
    """A number from 1 to 63 for each letter or digit, 0 for other characters."""
    letters = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 37)
    return np.where((codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 170)), 0, letters)


def subsequences(terms: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the subsequences' numbers, the terms they lie in, and their weight."""
    lengths = np.fromiter(map(len, terms), np.int64, len(terms))
    codes = letter_codes(np.frombuffer("".join(terms).encode("utf-32-le"), np.uint32).astype(np.int64))
    term = np.repeat(np.arange(len(terms)), lengths)
    for last in range(2, SPAN):
        a, c, owner = codes[:len(codes) - last], codes[last:], term[:len(codes) - last]
        whole = (owner == term[last:]) & (a > 0) & (c > 0)
        for middle in range(1, last):
            b = codes[middle:middle + len(a)]
            some = np.flatnonzero(whole & (b > 0))
            yield (a[some] * _LETTERS + b[some]) * _LETTERS + c[some], owner[some], DECAY ** (last + 1)


def kernel_sizes(count: int, found: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """The length of each term in the space of subsequences, for scaling kernels to at most about one."""
    squares = np.zeros(count)
    for _, owner, weight in found:
        squares += np.bincount(owner, minlength=count) * weight ** 2
    return np.sqrt(np.maximum(squares, DECAY ** 6))


def kernel(terms: list[str], landmarks: list[str]) -> np.ndarray:
    """Scaled similarities of terms (rows) and landmarks (columns)."""
    marks = list(subsequences(landmarks))
    known, place = np.unique(np.concatenate([m[0] for m in marks]), return_inverse=True)
    table, start = np.zeros((len(known), len(landmarks))), 0
    for numbers, owner, weight in marks:
        np.add.at(table, (place[start:start + len(numbers)], owner), weight)
        start += len(numbers)
    table /= kernel_sizes(len(landmarks), marks)
    found = list(subsequences(terms))
    result = np.zeros((len(terms), len(landmarks)))
    for numbers, owner, weight in found:
        at = np.minimum(np.searchsorted(known, numbers), len(known) - 1)
        shared = known[at] == numbers
        np.add.at(result, owner[shared], weight * table[at[shared]])
    return result / kernel_sizes(len(terms), found)[:, None]


class ToxicityModel:
    """A weight for each subsequence, the machine's offset, and the curve from the two worst terms to a score."""

    def __init__(self, weights: np.ndarray, offset: float, curve: tuple[float, float, float]):
        self.weights, self.offset, self.curve = weights.astype(np.float32), offset, curve
        self.digest = zlib.crc32(self.weights.tobytes(), zlib.crc32(repr((offset, curve)).encode()))

    def margins(self, terms: list[str]) -> np.ndarray:
        """How far each term lies on the toxic side."""
        sums, found = np.zeros(len(terms)), []
        for numbers, owner, weight in subsequences(terms):
            sums += np.bincount(owner, self.weights[numbers], len(terms)) * weight
            found.append((numbers[:0], owner, weight))
        return sums / kernel_sizes(len(terms), found) + self.offset


class _TermMargins(ChunkCache):
    """The margin of each distinct term."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        super().__init__(split_terms)

    def clear(self) -> None:
        super().clear()
        self.margins = np.empty(0)

    def add(self, chunks: list[str]) -> None:
        self.margins = np.concatenate([self.margins, self.model.margins(chunks)])

    def worst_two(self, texts: list[str]) -> np.ndarray:
        """The two highest margins among the different terms of each text; -2 where there are fewer terms."""
        row, counts = self.number(texts)
        worst, end = np.full((len(texts), 2), -2.0), 0
        for k, count in enumerate(counts.tolist()):
            rows = row[end:end + count]
            end += count
            if count:
                margins = self.margins[rows]
                first = margins.argmax()
                worst[k, 0] = margins[first]
                worst[k, 1] = np.max(margins, where=rows != rows[first], initial=-2.0)
        return np.clip(worst, -2, 2)

    def score(self, texts: list[str]) -> np.ndarray:
        """A toxicity score from 0 to 1 for each text."""
        offset, *slopes = self.model.curve
        return 1 / (1 + np.exp(-np.clip(self.worst_two(texts) @ np.array(slopes) + offset, -500, 500)))


def term_contexts(sentences: Iterable[str]) -> Counter:
    """In how many different contexts (the word before) each term stands."""
    pairs = {pair for terms in map(split_terms, sentences) for pair in zip(terms, ["", *terms])}
    return Counter(term for term, _ in pairs)


def fit_machine(examples: list[str], labels: np.ndarray, landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Fit the machine (squared hinge loss, Newton steps); returns subsequence weights and offset."""
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    strong = values > 1e-6 * values[-1]
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    inputs = np.column_stack([kernel(examples, landmarks) @ whiten, np.ones(len(examples))])
    importance = 0.5 / np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = REGULARISATION * np.eye(inputs.shape[1])
    solution = np.zeros(inputs.shape[1])
    for _ in range(20):
        inside = labels * (inputs @ solution) < 1
        weighted = inputs[inside] * importance[inside, None]
        solution = np.linalg.solve(weighted.T @ inputs[inside] + ridge, weighted.T @ labels[inside])
    marks = list(subsequences(landmarks))
    shares = (whiten @ solution[:-1]) / kernel_sizes(len(landmarks), marks)
    weights = np.zeros(_LETTERS ** 3)
    for numbers, owner, weight in marks:
        np.add.at(weights, numbers, weight * shares[owner])
    return weights, float(solution[-1])


def fit_curve(inputs: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a little shrinkage: offset and one slope for each input."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(x.shape[1]),
                               x.T @ (labels - p) - 0.1 * curve)
        curve += step
    return tuple(curve.tolist())


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Train on texts with label 1 (toxic) or 0; every third text is kept for the curve."""
    calibrates = np.arange(len(texts)) % 3 == 2
    toxic, clean = (term_contexts(s for text, label, kept in zip(texts, labels, calibrates)
                                  if label == wanted and not kept for s in _SENTENCE_END.split(text))
                    for wanted in (1, 0))
    ratio = sum(clean.values()) / max(sum(toxic.values()), 1)
    positive = [t for t, n in toxic.most_common()
                if n >= LEAST_CONTEXTS and n * ratio >= LEAST_RATIO * (clean[t] + 0.5)]
    if not positive or not clean:
        return ToxicityModel(np.zeros(_LETTERS ** 3), -2.0, (-500.0, 0.0, 0.0))
    clean_terms = [t for t, _ in clean.most_common()]
    negative = clean_terms[:CLEAN_TERMS]
    for _ in range(ROUNDS):
        landmarks = positive[:LANDMARKS // 2] + negative[-LANDMARKS // 4:] + negative[:LANDMARKS // 4]
        examples = positive + negative
        sides = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        model = ToxicityModel(*fit_machine(examples, sides, list(dict.fromkeys(landmarks))), (0.0, 0.0, 0.0))
        margins = model.margins(clean_terms)
        worst = np.argsort(-margins)[:CLEAN_TERMS // 4]
        negative = list(dict.fromkeys(negative + [clean_terms[k] for k in worst[::-1] if margins[k] > -0.9]))
    held = np.flatnonzero(calibrates)
    inputs = _TermMargins(model).worst_two([texts[k] for k in held])
    return ToxicityModel(model.weights, model.offset, fit_curve(inputs, labels[held]))


_SCORERS: dict[int, _TermMargins] = {}


def scorer(model: ToxicityModel) -> Callable[[list[str]], np.ndarray]:
    """The process's scorer of a model; the tasks of a worker share its cache."""
    if model.digest not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[model.digest] = _TermMargins(model)
    return _SCORERS[model.digest].score


def score_column(text: Column, model: ToxicityModel) -> Column:
    """The toxicity score of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values, score_texts = texts.fillna("").tolist(), scorer(model)
        parts = [score_texts(values[a:b]) for a, b in slices(values)]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0))
    return score(text)


def train(documents: DataFrame, labels: DataFrame, usable: Column, label_column: str = "toxic") -> ToxicityModel:
    """Fit on the labelled documents that ``usable`` (over ``doc_id``) admits."""
    sample = labelled_sample(documents, labels, label_column, usable, ROWS_PER_CLASS)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def keep_clean(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents whose score lies below ``TOXIC_SCORE``, with all their columns."""
    return documents.where(score_column(F.col(text_column), model) < TOXIC_SCORE)
