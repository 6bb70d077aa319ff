"""Near duplicates by sketches against brute force."""

import random

import numpy as np
import pytest

from shoplens.llm import hyperminhash, queries


def shingles(text, size=4):
    words = (text or "").translate({k: k + 32 for k in range(65, 91)}).replace("\r", " ").split(" ")
    words = [w for part in words for w in part.replace("\n", " ").replace("\t", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(texts: dict) -> dict:
    """Size and smallest reachable id of each document, from all pairs."""
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if b < a and sets[a] and len(sets[a]) * 80 <= len(sets[b]) * 100 and len(sets[b]) * 80 <= len(sets[a]) * 100:
                if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    old, new = max(label[a], label[b]), min(label[a], label[b])
                    label = {k: new if x == old else x for k, x in label.items()}
    return {k: (len(sets[k]), label[k]) for k in texts}


def varied_texts() -> list:
    choose = random.Random(5)
    word = lambda: "".join(choose.choices("abcdef", k=3))
    common = [word() for _ in range(40)]
    texts = [None, "", " \n", "a", "A", "a b", "Same Words here", "same  words\nhere", "é É", "É é"]
    for _ in range(14):
        base = [word() for _ in range(choose.randint(5, 200))] + common
        for _ in range(9):
            copy = list(base)
            for _ in range(choose.randint(0, 7)):
                copy[choose.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("group_sets", [hyperminhash.GROUP_SETS, 4])
def test_components_equal_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr(hyperminhash, "GROUP_SETS", group_sets)
    texts = dict(enumerate(varied_texts()))
    rows = [(k, t, 0, "x") for k, t in texts.items()] + [(None, "a", 1, "x"), (3, "a", 0, "x")]
    found = hyperminhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n long, label string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts) and len(found) == len(texts)


def test_no_rows(spark):
    assert hyperminhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_registers_estimate_similarity():
    numbers = np.random.default_rng(1).integers(0, 1 << 63, 30_000, np.uint64) * np.uint64(2)
    for shared in (0, 5000, 9000):
        a, b = numbers[:10_000], numbers[10_000 - shared:20_000 - shared]
        first, second = hyperminhash.registers([a, b])
        estimate = hyperminhash.estimated_similarity((first == second).mean(), len(a), np.array(len(b)))
        assert abs(estimate - shared / (20_000 - shared)) < 0.13


def test_query_over_tables_with_odd_rows(spark, root_odd):
    found = queries.sketched_near_duplicates(spark, root_odd)
    assert found.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root_odd}/documents.parquet").collect()}
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert result == brute_force(texts)
