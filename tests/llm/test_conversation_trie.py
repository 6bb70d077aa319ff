"""The prefix tree against one that is built by putting all texts together."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from shoplens.llm import conversation_trie, queries

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_order(row):
    role, text = row.role or "", row.text or ""
    digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
    return (row.turn is not None, row.turn or 0, digest)


def plain_trie(rows) -> set[tuple]:
    own = defaultdict(list)
    for row in sorted((r for r in rows if r.conv_id is not None), key=turn_order):
        own[row.conv_id].append((row.role or "", row.text or ""))
    rebuilt = {}
    for c in own:
        head = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:head] + own[c][head:])
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[child] for child in children[node])
    return {(members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in members[node] if rebuilt[c] == node).encode()).hexdigest())
            for node in members}


def check(spark, table):
    expected = plain_trie(table.collect())
    found = conversation_trie.prefix_trie(table, *rule()).select(COLUMNS).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def rule():
    from pyspark.sql import functions as F
    return F.expr("conv_id - conv_id % 5"), F.crc32(F.col("conv_id").cast("string")) % 9


SCHEMA = "conv_id long, turn long, role string, text string, depth int, size string"


def made_up_turns(convs: int, turns: int) -> list[tuple]:
    """Invented chats over few texts, so that many begin alike."""
    rows = [(c, t, ("user", "assistant")[t % 2], f"text {(c // 40 * t) % 3} é", 1, "x") for c in range(convs) for t in range((c * 7) % turns)]
    rows += [(300, t, None, None, 1, "x") for t in range(60)]  # a long chat of empty turns
    return rows + rows[:9] + [(None, 1, "user", "no id", 1, "x"), (7, None, "system", "first", 1, "x"), (1001, 0, "user", "alone", 1, "x")]


def test_nodes_equal_plain_trie(spark):
    check(spark, spark.createDataFrame(made_up_turns(200, 12), SCHEMA).repartition(5))


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "a", 1, "x")], [(5, 0, None, "a", 1, "x"), (5, 0, None, "a", 1, "x")]])
def test_few_rows(spark, rows):
    check(spark, spark.createDataFrame(rows, SCHEMA))


def test_shared_fingerprints_are_noticed(spark, monkeypatch):
    """With the factor 1 the order of turns doesn't matter, so other factors have to be taken."""
    used = []

    def weak_at_first(attempt: int) -> list[int]:
        used.append(attempt)
        return [1, 1] if attempt == 0 else [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]

    monkeypatch.setattr(conversation_trie, "factors", weak_at_first)
    check(spark, spark.createDataFrame([(0, 0, "u", "a", 1, ""), (0, 1, "u", "b", 1, ""), (10, 0, "u", "b", 1, ""), (10, 1, "u", "a", 1, "")], SCHEMA))
    assert used == [0, 1]


def test_query_over_tables_with_odd_rows(spark, root_odd):
    found = queries.conversation_prefixes(spark, root_odd)
    assert found.dtypes == [(name, "string" if name == "ends_sha256" else "bigint") for name in COLUMNS]
    assert set(map(tuple, found.collect())) == plain_trie(spark.read.parquet(f"{root_odd}/conversations.parquet").collect())
