"""Licence notices in documents, found by a trained classifier and confirmed by names and standard texts.

A text is read paragraph by paragraph, so a notice may be wrapped over lines, also
inside a comment block. The classifier, a multinomial logistic regression over the
licences and the class ``unknown``, judges every sentence of a paragraph by its runs of
one to three words; a paragraph has a licence if one of its sentences has. It learns from
ways to grant a licence, against ways to deny or only mention one, standard texts with
their words in disorder, and sentences of the corpus. Only runs of words that occur in the
grants, denials and mentions count, so prose around a notice doesn't thin it out. The least
probability that counts as a finding is calibrated on sentences kept out of training.

A finding is confirmed if the sentence names the licence or has most word pairs of a
standard text that doesn't name its licence, such as the MIT permission. Versions are read
from the text: ``gpl-2.0`` and ``gpl-3.0`` are told apart, and ``gpl`` is a notice without
a version.

Texts without any word that all notices have one of are settled by a table lookup for
each word, and only the others are read.

Defined results: null and empty texts have no findings; notices are found
wherever they stand in a text of any length, once for each paragraph and licence; rows
are scanned one by one, so repeated rows get equal results; an empty table gives no
rows, and a model trained on one knows no corpus sentences. Only the licences of
``TEMPLATES`` are known, and only notices in English. A sentence that grants one licence and
sets it against another can be read as a notice of both.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .chunk_cache import ChunkCache, slices

#: How a licence is granted by its name.
GRANTS = ("Licensed under the {}.", "This work is licensed under the {}.", "Released under the {}.", "License: {}", "{}",
          "This file is subject to the terms of the {}.", "SPDX-License-Identifier: {}", "Available under a {} license.",
          "You can redistribute it and/or modify it under the terms of the {}, or at your option any later version.",
          "You may use, copy and reuse this code under the terms of the {}, see the file.", "Governed by the {}.",
          "Everyone may use this under a {}.", "Distributed with the {}.", "This project uses the {}.", "The {} applies.",
          "Licensed under the {} (the License); you may not use this file except in compliance with the License.",
          "Published under the {}, which does not cover the logo.",
          "The source code was made available by its authors under the {}.", "Our photos are shared under the {}.",
          "Unlike others, this is released under the {}.")
#: How a licence is denied, or named without granting it.
MENTIONS = ("This code is not licensed under the {}.", "It is not released under the {}.", "This is not available under a {}.",
            "The file isn't distributed under the terms of the {}.", "No part of this is covered by the {}.",
            "Nothing here is available under the {}.", "We do not license this under the {}.",
            "It was never published under the {}.", "This work is no longer licensed under the {}.",
            "The {} does not apply.", "This is not subject to the terms of the {}.", "You may not use this under the {}.",
            "They compared the {} with others.", "There was a debate on the {} and its terms.", "A book about the {}.",
            "Unlike the {}, this has no terms.", "The history of the {} is long.", "The {} was written by lawyers.",
            "What does the {} mean?", "Critics of the {} disagree with its conditions.", "They moved away from the {}.",
            "A talk explained the {} to students.", "Some think that the {} is too strict.", "The text of the {} was discussed.")
#: Names that are also those of institutions, and how these are mentioned.
SHORT_NAMES = ("MIT", "ISC")
INSTITUTIONS = ("{}", "They studied at {} under a grant.", "A professor at {} said so.", "The {} laboratory was opened.",
                "Researchers from {} published a study.", "{} and other schools.")
#: Names of each licence, from which the classifier's examples of notices are made.
TITLES: dict[str, tuple[str, ...]] = {
    "apache": ("Apache License, Version 2.0", "Apache-2.0"),
    "bsd-2-clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "bsd-3-clause": ("BSD 3-Clause License", "New BSD License"),
    "cc0": ("CC0 1.0 Universal", "Creative Commons Zero"),
    **{f"cc-{kind}": (f"CC {kind.upper()} 4.0", f"Creative Commons {title} 4.0 International License")
       for kind, title in {"by": "Attribution", "by-nc": "Attribution-NonCommercial", "by-sa": "Attribution-ShareAlike",
                           "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                           "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "agpl": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "lgpl": ("GNU Lesser General Public License, version 2.1", "LGPL-3.0"),
    "gpl": ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
            "GNU GPL version 3"),
    "isc": ("ISC License",),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License, v. 2.0", "MPL-2.0"),
    "unlicense": ("Unlicense",),
}
#: Standard texts that do not name their licence.
BODIES: dict[str, tuple[str, ...]] = {
    "bsd-3-clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted.",),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
            "The authors have dedicated all copyright and related and neighboring rights to the public domain worldwide."),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",),
    "unlicense": ("This is free and unencumbered software released into the public domain.",),
    "all-rights-reserved": ("All rights reserved.",),
}
#: Notices by which each licence is declared.
TEMPLATES: dict[str, tuple[str, ...]] = {
    license: (*(grant.format(title) for title in TITLES.get(license, ()) for grant in GRANTS
                if grant != "{}" or title not in SHORT_NAMES), *BODIES.get(license, ()))
    for license in (*TITLES, "all-rights-reserved")}
#: Sentences that name a licence and are no notices.
COUNTEREXAMPLES = (*(mention.format(title) for titles in TITLES.values() for title in titles for mention in MENTIONS),
                   *(mention.format(name) for name in SHORT_NAMES for mention in INSTITUTIONS))
FAMILIES = ("unknown", *TEMPLATES)

#: Documents whose sentences stand for the class ``unknown`` in training, at most.
UNKNOWN_DOCUMENTS = 500
UNKNOWN_SENTENCES = 4000
#: Changed copies of all notices that name a licence together, of each standard text, and of each counterexample.
VARIANTS = 240
STANDARD_TEXT_VARIANTS = 60
COUNTEREXAMPLE_VARIANTS = 4
EPOCHS = 10
#: Share of a standard text's word pairs that a passage must hold.
LEAST_MATCH = 0.6
#: Shares of corpus sentences and of counterexamples that may pass the least probability.
FALSE_FINDINGS, FALSE_COUNTEREXAMPLES = 0.001, 0.01

FINDINGS = "array<struct<family: string, probability: double, template_match: double, sentence: string>>"

#: A line break ends no sentence, nor does the dot of "v. 2.0".
_SENTENCE_END = re.compile(r"[.!?][^\w\s]*\s+(?![a-z\d])")
#: An empty line, also one that holds only the marks of a comment block.
_PARAGRAPH_END = re.compile(r"\n[^\w\n]*(?=\n)")
_EDGES = ".,;:!?()[]\"'*#/%<>-“”‘’"


def _pattern(text: str) -> str:
    """A pattern in which a space stands for whatever separates two words of a sentence."""
    return text.replace("LICENSE", "licen[cs]e").replace(" ", r"[^\w.;!?]+")


_NC, _ND, _SA = (rf"(?:[^\w.;!?]*(?:{kind}))" for kind in ("nc|non-?commercial", "nd|no-?deriv(?:ative)?s?(?: works)?", "sa|share-?alike"))
_BY = r"\b(?:cc[^\w.;!?]*by|creative[^\w.;!?]+commons[^\w.;!?]+(?:\(?cc\)?[^\w.;!?]+)?(?:by|attribution))"
#: What names a licence; the first that fits at a place counts.
NAMES: dict[str, str] = {
    "apache": _pattern(r"\bapache (?:software )?LICENSE|\bapache(?=[^\w.;!?]*v?2(?:\.0)?\b)"),
    "bsd-2-clause": _pattern(r"\b(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd LICENSE)\b"),
    "bsd-3-clause": _pattern(r"\b(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b"),
    "cc0": _pattern(r"\bcc0\b|\bcreative commons zero\b"),
    "cc-by-nc-nd": _BY + _NC + _ND + r"\b",
    "cc-by-nc-sa": _BY + _NC + _SA + r"\b",
    "cc-by-nc": _BY + _NC + r"\b",
    "cc-by-nd": _BY + _ND + r"\b",
    "cc-by-sa": _BY + _SA + r"\b",
    "cc-by": _BY + r"\b",
    "agpl": _pattern(r"\b(?:gnu )?affero (?:general public LICENSE|gpl)|\bagpl(?=\b|v?\d)"),
    "lgpl": _pattern(r"\b(?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)|\b(?:gnu )?lgpl(?=\b|v?\d)"),
    "gpl": _pattern(r"\b(?:gnu )?general public LICENSE|\b(?:gnu )?gpl(?=\b|v?\d)"),
    "isc": _pattern(r"\bisc LICENSEd?\b|(?-i:\bISC\b)"),
    "mit": _pattern(r"\b(?:mit|expat|x11) LICENSEd?\b|(?-i:\bMIT\b)"),
    "mpl": _pattern(r"\bmozilla public LICENSE|\bmpl(?=\b|v?\d)"),
    "unlicense": r"\bunlicen[cs]e\b",
}
VERSIONED = {"apache", "cc0", "agpl", "lgpl", "gpl", "mpl", *(name for name in NAMES if name.startswith("cc-"))}
_NAME = re.compile("|".join(f"({pattern})" for pattern in NAMES.values()), re.I)
_NUMBER = r"(\d(?:\.\d)?)(?!\w|\.\d)"
_VERSION_AFTER = re.compile(r"(?:(?:\W*\(\w+\))?[^\w.;!?]*|[^\d.!?]{0,150}?\bv(?:ersion|\.)?[^\w;!?]*)v?" + _NUMBER, re.I)
#: Characters before a name that hold "version 2", at most 60 characters more, and "of the".
VERSION_REACH = 120
_VERSION_BEFORE = re.compile(r"\bv(?:ersion)?\W*" + _NUMBER + r"[^.;!?]{0,60}\bof\W+the\W+$", re.I)
#: Every name and standard text has one of these in some word.
_SIGNS = re.compile(r"licen[cs]e|apache|bsd|cc0|\bcc\b|cc-by|creative|gpl|affero|mpl|(?-i:\b(?:MIT|ISC)\b)|reserved|permission|granted|"
                    r"redistribution|binary|unencumbered|domain|waived|neighboring", re.I)
_BSD_START = re.compile(r"redistribution\W+and\W+use\W+in\W+source", re.I)
#: The conditions of a BSD licence end at its disclaimer or at the next BSD licence.
_BSD_END = re.compile(_BSD_START.pattern + r"|this\W+software\W+is\W+provided", re.I)


def clean_word(word: str) -> str:
    return word.strip(_EDGES).lower()


def words_of(sentence: str) -> list[str]:
    return [w for w in map(clean_word, sentence.split()) if w]


def pairs_of(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def passage_words(passage: str) -> list[str]:
    """The words of a passage without numbers, and with one word for each licence however its name is written."""
    def word(name: re.Match[str]) -> str:
        kind = "name" if name[0] in SHORT_NAMES else "license"
        return f" {kind}={list(NAMES)[name.lastindex - 1]} "
    return [w for w in words_of(_NAME.sub(word, passage)) if not re.fullmatch(r"v?[\d.]+", w)]


def runs(words: list[str]) -> set[str]:
    """All runs of one to three words."""
    return {" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)}


def named_licenses(sentence: str) -> Iterator[tuple[int, int, str, str, float]]:
    """Start, end, licence, version and match of each licence name."""
    for name in _NAME.finditer(sentence):
        license, end, version = list(NAMES)[name.lastindex - 1], name.end(), ""
        if license in VERSIONED:
            if number := _VERSION_BEFORE.search(sentence, max(0, name.start() - VERSION_REACH), name.start()):
                version = number[1]
            elif number := _VERSION_AFTER.match(sentence, end):
                version, end = number[1], number.end()
        yield name.start(), end, license, version, 1.0


_BODY_PAIRS = [(license, pairs_of(words_of(text)), len(words_of(text))) for license, texts in BODIES.items() for text in texts]


def standard_texts(sentence: str) -> Iterator[tuple[int, int, str, str, float]]:
    """The same for each place that holds most word pairs of a standard text."""
    words = [(m.start(), m.end(), w) for m in re.finditer(r"\S+", sentence) if (w := clean_word(m[0]))]
    pairs = [(a[2], b[2]) for a, b in zip(words, words[1:])]
    for license, wanted, length in _BODY_PAIRS:
        places, after = [k for k, pair in enumerate(pairs) if pair in wanted], 0
        for first, place in enumerate(places):
            if place < after:
                continue
            held, last = set(), place
            for other in places[first:bisect_left(places, place + length + length // 2)]:
                if pairs[other] not in held:
                    held.add(pairs[other])
                    last = other
            if len(held) >= LEAST_MATCH * len(wanted):
                yield words[place][0], words[last + 1][1], license, "", len(held) / len(wanted)
                after = last + 1


def bsd_kind(conditions: str) -> str:
    """Which BSD licence has these conditions; without any, the most common one."""
    conditions = " ".join(words_of(conditions))
    if "advertising materials" in conditions:
        return "bsd-4-clause"
    if "binary form must reproduce" in conditions and "endorse or promote" not in conditions:
        return "bsd-2-clause"
    return "bsd-3-clause"


class LicenseModel:
    """Class weights of each known run of words and, in the last row, of the class itself; the least probability of a finding."""

    def __init__(self, vocabulary: dict[str, int], weights: np.ndarray, least_probability: float):
        self.vocabulary, self.weights, self.least_probability = vocabulary, weights, least_probability
        self.digest = zlib.crc32(weights.tobytes())

    def inputs(self, words: list[str]) -> np.ndarray:
        """Rows of the known runs of words."""
        return np.array(sorted(self.vocabulary[r] for r in runs(words) if r in self.vocabulary), np.int64)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = self.weights[rows].sum(axis=0) / np.sqrt(max(len(rows), 1)) + self.weights[-1]
        shares = np.exp(scores - scores.max())
        return shares / shares.sum()

    def certainty(self, words: list[str]) -> np.ndarray:
        """For each licence, how probable it is if the sentence is either its notice or none."""
        shares = self.probabilities(self.inputs(words))
        return shares[1:] / (shares[1:] + shares[0])


def variants(random: np.random.Generator, filler: list[str]) -> Iterator[tuple[list[str], int]]:
    """Notices and counterexamples with words put in, notices also with words left out, and standard texts in disorder."""
    def disturbed(words: list[str]) -> list[str]:
        place = int(random.integers(0, len(words) + 1))
        inside = [random.choice(filler)] if random.random() < 0.3 else []
        before, after = (list(random.choice(filler, random.integers(0, 6))) for _ in range(2))
        return [*before, *words[:place], *inside, *words[place:], *after]

    for family, templates in TEMPLATES.items():
        for template in templates:
            words, is_standard_text = passage_words(template), template in BODIES.get(family, ())
            for k in range(STANDARD_TEXT_VARIANTS if is_standard_text else -(-VARIANTS // len(templates))):
                yield disturbed([w for w in words if "=" in w or random.random() > 0.05] or words), FAMILIES.index(family)
                if is_standard_text and k % 4 == 0:
                    yield list(random.permutation(words + list(random.choice(filler, 3)))), 0
    for text in COUNTEREXAMPLES:
        for _ in range(COUNTEREXAMPLE_VARIANTS):
            yield disturbed(passage_words(text)) if text not in SHORT_NAMES else passage_words(text), 0


def may_be_notice(sentence: str) -> bool:
    """Whether a corpus sentence names a licence or holds a standard text, so that it can't stand for ``unknown``."""
    if not _SIGNS.search(sentence):
        return False
    named = any(name[0] not in SHORT_NAMES for name in _NAME.finditer(sentence))
    return named or re.search("licen[cs]e", sentence, re.I) is not None or next(standard_texts(sentence), None) is not None


def fit(sentences: list[str]) -> LicenseModel:
    """Train on notices against counterexamples and corpus sentences; a fifth of the last two calibrates the least probability."""
    random = np.random.default_rng(0)
    unknown = [passage_words(s) for s in sentences if not may_be_notice(s)]
    filler = sorted({w for words in unknown[:200] for w in words if "=" not in w}) or ["text"]
    known = sorted({r for text in (*COUNTEREXAMPLES, *(t for texts in TEMPLATES.values() for t in texts)) for r in runs(passage_words(text))})
    model = LicenseModel({r: k for k, r in enumerate(known)}, np.zeros((len(known) + 1, len(FAMILIES)), np.float32), 0.5)
    made = list(variants(random, filler))
    examples = made + [(words, 0) for words in unknown]
    kept_out = {k for k in random.permutation(len(examples))[::5].tolist() if examples[k][1] == 0}
    rows = [(model.inputs(words), label) for k, (words, label) in enumerate(examples) if k not in kept_out]
    for epoch in range(EPOCHS):
        for k in random.permutation(len(rows)):
            inputs, label = rows[k]
            wrong = model.probabilities(inputs)
            wrong[label] -= 1
            model.weights[inputs] -= 2 / (1 + epoch) / np.sqrt(max(len(inputs), 1)) * wrong
            model.weights[-1] -= 0.05 / (1 + epoch) * wrong
    limits = [0.5]
    for part, share in ((range(len(made)), FALSE_COUNTEREXAMPLES), (range(len(made), len(examples)), FALSE_FINDINGS)):
        if best := [float(model.certainty(examples[k][0]).max()) for k in part if k in kept_out]:
            limits.append(float(np.quantile(best, 1 - share)))
    return LicenseModel(model.vocabulary, model.weights, max(limits))


class _Scanner(ChunkCache):
    """Remembers which words are signs of a notice, so that a text without any is passed over."""

    def __init__(self, model: LicenseModel):
        self.model = model
        super().__init__(str.split)

    def clear(self) -> None:
        super().clear()
        self.is_sign = np.empty(0, bool)

    def add(self, chunks: list[str]) -> None:
        self.is_sign = np.concatenate([self.is_sign, [_SIGNS.search(c) is not None for c in chunks]])

    def findings(self, text: str) -> Iterator[tuple[str, float, float, str]]:
        """The notices of one text in order."""
        start = 0
        for end in [*(m.start() for m in _PARAGRAPH_END.finditer(text)), len(text)]:
            if _SIGNS.search(text, start, end):
                yield from self.paragraph_findings(text, start, end)
            start = end

    def paragraph_findings(self, text: str, start: int, end: int) -> Iterator[tuple[str, float, float, str]]:
        """The notices of one paragraph, each licence and version once; a bare name adds nothing to one with a version."""
        found: dict[str, tuple[float, float, str]] = {}
        begin = start
        for stop in [*(m.end() for m in _SENTENCE_END.finditer(text, start, end)), end]:
            if _SIGNS.search(text, begin, stop):
                for family, *rest in self.sentence_findings(text, begin, stop):
                    found.setdefault(family, tuple(rest))
            begin = stop
        for family, rest in found.items():
            if not any(re.fullmatch(re.escape(family) + r"-\d\.\d", other) for other in found):
                yield family, *rest

    def sentence_findings(self, text: str, start: int, end: int) -> Iterator[tuple[str, float, float, str]]:
        sentence = text[start:end]
        certainty = self.model.certainty(passage_words(sentence))
        if certainty.max() < self.model.least_probability:
            return
        for first, last, license, version, match in sorted([*named_licenses(sentence), *standard_texts(sentence)]):
            probability = float(certainty[FAMILIES.index(license) - 1])
            if probability < self.model.least_probability:
                continue
            if license == "bsd-3-clause" and _BSD_START.match(sentence, first):
                following = _BSD_END.search(text, start + last)
                license = bsd_kind(text[start + last:following.start() if following else len(text)])
            # The lines that hold the name or standard text.
            line, line_end = sentence.rfind("\n", 0, first) + 1, sentence.find("\n", last)
            yield (license + (f"-{float(version)}" if version else ""), probability, match,
                   sentence[line:line_end if line_end >= 0 else len(sentence)].strip())

    def scan(self, texts: list[str]) -> list[list[tuple[str, float, float, str]]]:
        """The findings of each text in order."""
        row, counts = self.number(texts)
        signed = np.unique(np.repeat(np.arange(len(texts)), counts)[self.is_sign[row]])
        found: list[list[tuple[str, float, float, str]]] = [[] for _ in texts]
        for k in signed.tolist():
            found[k] = list(self.findings(texts[k]))
        return found


_SCANNERS: dict[int, _Scanner] = {}


def findings_column(text: Column, model: LicenseModel) -> Column:
    """The licence notices of a text column, as an array of structs."""
    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.Series:
        if model.digest not in _SCANNERS:
            _SCANNERS.clear()
            _SCANNERS[model.digest] = _Scanner(model)
        values = texts.fillna("").tolist()
        names = ("family", "probability", "template_match", "sentence")
        return pd.Series([[dict(zip(names, f)) for f in found] for a, b in slices(values)
                          for found in _SCANNERS[model.digest].scan(values[a:b])], dtype=object)
    return scan(text)


def train(documents: DataFrame) -> LicenseModel:
    """Fit with sentences of at most ``UNKNOWN_DOCUMENTS`` documents, picked by a hash of their ids, as unknown."""
    texts = documents.select("doc_id", "text").where("doc_id is not null and text <> ''")
    # Only ids are sorted; then one text of each comes to the driver.
    picked = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNKNOWN_DOCUMENTS)
    sample = texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")).toPandas()
    sentences = [s for text in sample.sort_values("doc_id")["text"] for s in _SENTENCE_END.split(text) if s.strip()]
    order = np.random.default_rng(0).permutation(len(sentences))[:UNKNOWN_SENTENCES]
    return fit([sentences[k] for k in order])
