"""Vector search and near duplicates against brute force; rule ledger against plain counting."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import bitslice_search, jaccard_join, quality_rules


def test_top_matches_equal_brute_force(spark):
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(0, 0.3, (300, 9)).round(2)
    vectors[200:] = vectors[:100]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(400, None, ""), (401, [1.0, None], ""), (450, [float("nan")] * 9, ""), (None, [1.0] * 9, "")]
    found = bitslice_search.top_matches(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, score string"),
                                        F.col("id") % 50 == 0, 5, 256).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in own] == [(k, scores[k]) for k in best]
    assert len(found) == 30


def test_many_blocks_find_the_same(spark, monkeypatch):
    vectors = np.random.default_rng(4).integers(-9, 9, (200, 5)).astype(float)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = set(map(tuple, bitslice_search.top_matches(table, F.col("id") % 2 == 0, 3, 1).collect()))
    for name, size in (("BLOCK_VECTORS", 70), ("BLOCK_QUERIES", 9), ("QUERY_BLOCKS_AT_ONCE", 2)):
        monkeypatch.setattr(bitslice_search, name, size)
    assert set(map(tuple, bitslice_search.top_matches(table, F.col("id") % 2 == 0, 3, 1).collect())) == whole and len(whole) == 300


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], schema)
    assert [tuple(r) for r in bitslice_search.top_matches(two, F.lit(True), 5, 256).orderBy("query_id").collect()] == [
        (0, 1, 1, -131072), (1, 1, 0, -131072)]
    assert bitslice_search.top_matches(two.where("false"), F.lit(True), 5, 256).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    choose = random.Random(2)
    word = lambda: "".join(choose.choices("abcdef", k=3))
    common = [word() for _ in range(40)]
    texts = [None, "", "  ", "a", "A", "a b", "Same Words here", "same  words\nhere"]
    for _ in range(12):
        base = [word() for _ in range(choose.randint(20, 200))] + common
        for _ in range(8):
            copy = list(base)
            for _ in range(choose.randint(0, 6)):
                copy[choose.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    sets = list(map(shingles, texts))
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    rows = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)] + [(None, "a", 1, "x"), (3, "a", 0, "x")],
                                 "doc_id long, text string, n long, component string")
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(rows).collect()}
    assert [found[k].component_id for k in range(len(texts))] == label
    assert [found[k].n_shingles for k in range(len(texts))] == list(map(len, sets))
    assert jaccard_join.near_duplicates(rows.where("false")).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 3)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 40, 4)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.near_duplicates(rows).collect()} == {0}


def test_one_row_of_each_stays_whatever_its_id(spark):
    text = {name: " ".join(f"{name}{k}" for k in range(30)) for name in "abcd"}
    longer = text["b"] + " and some more words that stand in no other text"
    rows = [(1, text["a"]), (1, text["a"]),  # one id, equal texts
            (2, text["a"]), (2, longer),  # one id, a copy and a text of its own
            (None, text["a"]), (None, text["c"]), (None, text["c"]), (None, text["d"]), (5, text["d"]), (4, text["d"]),
            (None, None), (6, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(1, text["a"]), (2, longer), (None, text["c"]), (4, text["d"]), (None, None), (6, "")])


def test_shared_shingles_are_counted_over_many_tasks(spark):
    """A passage that every document holds stands out; what reaches the driver is far less than a table from each task."""
    common = " ".join(f"passage{k}" for k in range(12))
    documents = spark.range(2000).select(F.concat(F.lit(common), F.expr("repeat(concat(' w', id), 3)")).alias("text")).repartition(100)
    counts = jaccard_join.shingle_counts(documents, 17)
    passage = jaccard_join.shingle_sets([common], 5)[0] >> np.uint64(64 - 17)
    assert len(passage) == 8 and (counts[passage.astype(int)] >= 2000).all() and np.count_nonzero(counts) < 100


def test_row_column_of_the_input_stays(spark):
    rows = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y"), (3, "other", "z")], "doc_id long, text string, _row string")
    kept = jaccard_join.keep_one_of_each(rows)
    assert kept.columns == rows.columns and sorted(map(tuple, kept.collect())) == [(1, "a b c", "x"), (3, "other", "z")]


def test_ledger_equals_plain_counting(spark):
    choose = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b c a b c", "x " * 70, "EIN SATZ! " * 30, "l 1\nl 1\n\n \nl 2\nl 1", "日本 é # * |"]
    texts += [" ".join(choose.choices("abcd", k=choose.randint(1, 90))) for _ in range(40)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    ledger = quality_rules.build_ledger(rows)
    for row in ledger.collect():
        text = texts[row.document.doc_id] or ""
        words = text.split()
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        lines = [line for line in text.split("\n") if line.strip()]
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
    kept = quality_rules.keep_passing(rows)
    assert kept.columns == rows.columns
    alone = {(r.policy, r.rule): r.n_failed_alone for r in quality_rules.ablations(ledger).collect()}
    without = ledger.where(F.col("failed_rules").bitwiseAND(F.lit(3)) == 1).count()
    assert alone["base", "few_words"] == without
    assert quality_rules.build_ledger(rows.where("false")).count() == 0
