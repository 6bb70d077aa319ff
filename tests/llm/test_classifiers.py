"""Classifiers learn invented signals and judge texts they have not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import license_scan, quality_classifier, toxicity

# Made-up words stand for insults in these tests.
INSULTS = ["grubnak", "zolfwit", "plimdorf"]


def sentence(choose, extra=()):
    words = ["".join(choose.choices(["ba", "ne", "ti", "so", "ra"], k=choose.randint(1, 3))) for _ in range(40)]
    for word in extra:
        words.insert(choose.randrange(len(words)), word)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def toxicity_model():
    choose = random.Random(5)
    labels = np.array([k % 2 for k in range(300)])
    return toxicity.fit([sentence(choose, choose.sample(INSULTS, 2) if y else ()) for y in labels], labels)


def test_toxicity_finds_disguised_insults(toxicity_model):
    choose, score = random.Random(6), toxicity.scorer(toxicity_model)
    plain = [sentence(choose, ["grubnak", "zolfwit"]) for _ in range(50)]
    disguised = [sentence(choose, ["g.rub.nak", "zolf-wit", "plimm dorf"]) for _ in range(50)]
    spelled = [sentence(choose, ["g r u b n a k", "z o l f w i t"]) for _ in range(50)]
    clean = [sentence(choose) for _ in range(200)]
    assert (score(plain) >= 0.3).mean() > 0.95
    assert (score(disguised) >= 0.3).mean() > 0.8
    assert (score(spelled) >= 0.3).mean() > 0.8
    assert (score(clean) < 0.3).mean() > 0.97


def test_toxicity_of_odd_texts(spark, toxicity_model):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "…", None), (4, "ba " * 50_000, "")], "doc_id long, text string, score string")
    scores = [r[0] for r in rows.select(toxicity.score_column(F.col("text"), toxicity_model)).collect()]
    assert all(0 <= s < 0.3 for s in scores)
    assert toxicity.keep_clean(rows, toxicity_model).columns == rows.columns
    assert toxicity.keep_clean(rows.where("false"), toxicity_model).count() == 0


def test_quality_learns_and_scores_held_out_texts(spark):
    choose = random.Random(7)
    poor = lambda: " ".join(w + "%%%" for w in sentence(choose).split()) if choose.random() < 0.5 else "so " * 80
    labels = np.array([k % 2 for k in range(200)])
    model = quality_classifier.fit([sentence(choose) if y else poor() for y in labels], labels, 0.5)
    texts = [sentence(choose) for _ in range(50)] + [poor() for _ in range(50)]
    scores = quality_classifier.scorer(model)(texts)
    assert scores[:50].min() > 0.5 > scores[50:].max()
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 100_000)], "doc_id long, text string")
    assert all(0 <= r[0] <= 1 for r in rows.select(quality_classifier.score_column(F.col("text"), model)).collect())
    assert quality_classifier.fit(["a"], np.array([1]), 0.5).bias == 0


def test_license_notices(spark):
    choose = random.Random(8)
    model = license_scan.fit([sentence(choose) for _ in range(300)] + ["The right to roam under the open sky."])
    texts = [sentence(choose) + "\nReleased under the MIT License.\n" + sentence(choose),
             "All rights reserved. Licensed under CC BY-NC 4.0.", "They sold the license under the table.", None, "",
             sentence(choose) * 200 + " Licensed under the Apache License, Version 2.0."]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, findings string")
    found = [[f.family for f in r[0]] for r in rows.select(license_scan.findings_column(F.col("text"), model)).collect()]
    assert found == [["mit"], ["all-rights-reserved", "cc-by-nc-4.0"], [], [], [], ["apache-2.0"]]


# Made-up texts around the standard notices of well-known licences.
NOTICES = {
    "gpl-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "gpl-2.0": """ * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.""",
    "lgpl-2.1": """modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "agpl-3.0": "Everyone may use this under the GNU\nAffero General Public License, version 3.",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "apache-2.0": "# SPDX-License-Identifier: Apache-2.0\nimport os",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "bsd-2-clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.

2. Redistributions in binary form must reproduce the above copyright notice.""",
    "cc0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide.""",
    "unlicense": "This is free and unencumbered software released into\nthe public domain.",
    "mit": "You may reuse the code under the terms of\nthe MIT licence, see the file.",
    "cc-by-sa-4.0": "All photos may be reused under a Creative Commons\nAttribution-ShareAlike 4.0 licence.",
}


def test_standard_reworded_and_wrapped_notices():
    choose = random.Random(9)
    scanner = license_scan._Scanner(license_scan.fit([sentence(choose) for _ in range(300)]))
    texts = [f"{sentence(choose)}\n\n{notice}\n\n{sentence(choose)}" for notice in NOTICES.values()]
    assert [[family for family, *_ in found] for found in scanner.scan(texts)] == [[family] for family in NOTICES]
    mentions = ["He compared the MIT License with others in a long talk about the history of software and the law.",
                "She studied at MIT under a scholarship.", "MIT!!", "This code is not licensed under the MIT License.",
                "There was a long debate on the GNU General Public License in parliament.",
                "This library is not currently released under the Apache License, Version 2.0."]
    assert scanner.scan(mentions) == [[] for _ in mentions]


def test_notices_in_long_sentences_and_with_long_conditions():
    choose = random.Random(10)
    scanner = license_scan._Scanner(license_scan.fit([sentence(choose) for _ in range(300)]))
    words = sentence(choose).rstrip(".")
    far = f"Released under, {' '.join([words] * 10)}, the MIT License."
    conditions = NOTICES["bsd-2-clause"].replace("copyright notice.", f"copyright notice. {sentence(choose) * 40}", 1)
    four = conditions + "\n\n3. All advertising materials must display this sentence.\n\nThis software is provided as is."
    texts = [far, conditions, four, four + "\n\n" + NOTICES["bsd-2-clause"]]
    assert [[family for family, *_ in found] for found in scanner.scan(texts)] == [
        ["mit"], ["bsd-2-clause"], ["bsd-4-clause"], ["bsd-4-clause", "bsd-2-clause"]]


def test_license_classifier_is_trained_on_one_text_for_each_id(spark):
    choose = random.Random(11)
    rows = [(k % 20, sentence(choose)) for k in range(60)] + [(None, "x"), (99, None), (98, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = license_scan.train(documents)
    assert model.digest == license_scan.train(documents.repartition(5)).digest
    assert license_scan._Scanner(license_scan.train(documents.where("false"))).scan(["Released under the MIT License."])[0][0][0] == "mit"
