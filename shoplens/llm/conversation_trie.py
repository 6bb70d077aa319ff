"""A prefix tree of conversations, some of which begin with turns of another one.

A conversation may be rebuilt: the first turns of its base conversation, then its
own turns after as many. Every distinct sequence of first turns is a node of the
tree. Texts are read once, to take their digests and sizes; all later work uses
fingerprints of 128 bits that can be multiplied:

1. Turns are sorted over all tasks, so a conversation of any length is spread over
   many. Each gets the product of its conversation's turns so far. Tasks multiply
   their own stretches; what a stretch continues is put before it afterwards.
2. A rebuilt prefix is the product of the base's head and the own suffix, which is
   the own prefix divided by the own head. No text is put together.
3. Rebuilt turns with equal products form a node. Every member's turn is compared
   with the node's by the stored digests (SHA-256); should two sequences ever share
   a fingerprint, all fingerprints are taken anew with other factors.
4. Sums over subtrees need no walk through the tree: each conversation carries what
   it shares with smaller ids, and nodes add this up over their members.

Defined results: turns are in order of ``turn``, null first; of turns with one
number, the order of their digests decides, and repeated rows count as turns. Null
roles and texts are empty. Rows without a conversation id are left out. An empty
table gives no rows, not even the root. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_path

#: A stretch of turns: how many, their product in two halves, and the bytes of their texts.
STRETCH = ["turns", "product_1", "product_2", "bytes"]
DIGEST = ["digest_1", "digest_2", "digest_3", "digest_4"]


def factors(attempt: int) -> list[int]:
    """Two odd numbers, which have inverses among 64-bit numbers."""
    return (np.random.default_rng(attempt).integers(1 << 40, 1 << 63, 2) * 2 + 1).tolist()


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """Powers among 64-bit numbers; negative exponents divide."""
    distinct, place = np.unique(exponents, return_inverse=True)
    return np.array([pow(base, e, 1 << 64) for e in distinct.tolist()], np.uint64)[place]


def multiply(first: np.ndarray, second: np.ndarray, bases: list[int]) -> np.ndarray:
    """The stretch of ``first`` followed by ``second``, row by row."""
    result = first + second
    for k, base in enumerate(bases, 1):
        result[:, k] = first[:, k] + second[:, k] * powers(base, first[:, 0].view(np.int64))
    return result


def divide(whole: np.ndarray, first: np.ndarray, bases: list[int]) -> np.ndarray:
    """What follows ``first`` in ``whole``: the inverse of ``multiply``."""
    result = whole - first
    for k, base in enumerate(bases, 1):
        result[:, k] *= powers(base, -first[:, 0].view(np.int64))
    return result


def numbers(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Long columns as unsigned rows."""
    return np.column_stack([batch.column(name).to_numpy() for name in names]).view(np.uint64)


def columns(names: list[str], values: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(names, np.ascontiguousarray(values.T).view(np.int64)))


def longs(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def running_products(batches: Iterator[pa.RecordBatch], bases: list[int]) -> Iterator[pa.RecordBatch]:
    """For each turn, the stretch of its conversation's turns up to it, as far as they are in this partition."""
    part, last, before = TaskContext.get().partitionId(), None, np.zeros(4, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        conversation, size = batch.column("conv_id").to_numpy(), batch.column("size").to_numpy()
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 4)
        begins = np.append(conversation[0] != last, conversation[1:] != conversation[:-1])
        place = np.arange(len(batch))
        start = np.maximum.accumulate(np.where(begins, place, 0))
        held = np.where(np.logical_or.accumulate(begins)[:, None], np.uint64(0), before)
        turns = place - start + held[:, 0].view(np.int64) + 1
        single = np.column_stack([np.ones(len(batch), np.uint64), size.view(np.uint64), size.view(np.uint64), size.view(np.uint64)])
        for k, base in enumerate(bases, 1):
            single[:, k] = digests[:, k - 1] * powers(base, turns)
        total = single.cumsum(axis=0, dtype=np.uint64)
        stretch = total - (total - single)[start] + held
        last, before = conversation[-1], stretch[-1]
        yield pa.RecordBatch.from_pydict({"part": np.full(len(batch), part), "conv_id": conversation, "size": size}
                                         | columns(STRETCH, stretch) | columns(DIGEST, digests))


def continued_stretches(parts: list[tuple], bases: list[int]) -> dict[int, tuple[int, np.ndarray]]:
    """For partitions that begin inside a conversation: its id and all its turns before.

    ``parts`` has the first and last conversation of each partition in order, and the last one's stretch in it.
    """
    result, last, before = {}, None, np.zeros((1, 4), np.uint64)
    for part, first, (end, *stretch) in parts:
        stretch = np.array([stretch], np.int64).view(np.uint64)
        if first == last:
            result[part] = (first, before)
        before = multiply(before, stretch, bases) if first == last == end else stretch
        last = end
    return result


def fingerprinted_turns(conversations: DataFrame, bases: list[int]) -> DataFrame:
    """All turns with their digest, size and the stretch of their conversation up to them."""
    spark = conversations.sparkSession
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    order = ["conv_id", "turn", "digest", "row"]  # by row, so that even equal rows can be dealt to several tasks
    turns = (conversations.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"),
                     F.monotonically_increasing_id().alias("row"))
             .repartitionByRange(*order).sortWithinPartitions(*order))
    path = work_path(spark, "conversation_turns")
    (turns.select("conv_id", "digest", "size")
     .mapInArrow(lambda batches: running_products(batches, bases), longs("part", "conv_id", "size", *STRETCH, *DIGEST)).write.parquet(path))
    turns = spark.read.parquet(path)
    parts = turns.groupBy("part").agg(F.min("conv_id"), F.max(F.struct("conv_id", *STRETCH))).orderBy("part").collect()
    continued = spark.sparkContext.broadcast(continued_stretches(parts, bases))  # one row for each partition at most

    def put_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretch, part, conversation = numbers(batch, STRETCH), batch.column("part").to_numpy(), batch.column("conv_id").to_numpy()
            for number in np.unique(part).tolist():
                if number in continued.value:
                    first, before = continued.value[number]
                    rows = np.flatnonzero((part == number) & (conversation == first))
                    stretch[rows] = multiply(np.repeat(before, len(rows), axis=0), stretch[rows], bases)
            others = {name: batch.column(name) for name in ("conv_id", "size", *DIGEST)}
            yield pa.RecordBatch.from_pydict(others | columns(STRETCH, stretch))
    return turns.mapInArrow(put_before, longs("conv_id", "size", *DIGEST, *STRETCH))


def rebuilding_plan(turns: DataFrame, base: Column, head_turns: Column) -> DataFrame:
    """For each conversation the stretch taken from its base (``taken_``) and the own one left out for it (``skipped_``)."""
    lengths = turns.groupBy("conv_id").agg(F.max("turns").alias("length"))
    plan = (lengths.withColumns({"base": base, "head": head_turns.cast("long")})
            .join(lengths.select(F.col("conv_id").alias("base"), F.col("length").alias("base_length")), "base", "left"))
    for kind, owner, length in (("taken", "base", "base_length"), ("skipped", "conv_id", "length")):
        stretches = turns.select(F.col("conv_id").alias(owner), *(F.col(name).alias(f"{kind}_{name}") for name in STRETCH))
        plan = (plan.withColumn(f"{kind}_turns", F.least("head", F.coalesce(length, F.lit(0))))
                .join(stretches, [owner, f"{kind}_turns"], "left").fillna(0, [f"{kind}_{name}" for name in STRETCH]))
    return plan.withColumn("all_turns", F.expr("taken_turns + length - skipped_turns"))


def rebuilt_turns(turns: DataFrame, plan: DataFrame, bases: list[int]) -> DataFrame:
    """Every turn of every rebuilt conversation with the stretch up to it."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, skipped = (numbers(batch, [f"{kind}_{name}" for name in STRETCH]) for kind in ("taken", "skipped"))
            stretch = multiply(taken, divide(numbers(batch, STRETCH), skipped, bases), bases)
            others = {name: batch.column(name) for name in ("conv_id", "all_turns", "size", *DIGEST)}
            yield pa.RecordBatch.from_pydict(others | columns(STRETCH, stretch))

    heads = (turns.withColumnRenamed("conv_id", "base").join(plan.select("conv_id", "base", "taken_turns", "all_turns"), "base")
             .where("turns <= taken_turns").select("conv_id", "all_turns", "size", *DIGEST, *STRETCH))
    own = turns.join(plan.drop("base", "head", "length", "base_length"), "conv_id").where("turns > skipped_turns")
    return heads.union(own.mapInArrow(rebuild, longs("conv_id", "all_turns", "size", *DIGEST, *STRETCH)))


def placed_turns(rebuilt: DataFrame) -> DataFrame:
    """Each rebuilt turn with its node: ``top``, the smallest member, whether all members end there, and whether digests differ."""
    spark, node = rebuilt.sparkSession, ["turns", "product_1", "product_2"]
    path = work_path(spark, "trie_nodes")  # read back, the join deals both sides anew and can split a node with many members
    rebuilt.groupBy(*node).agg(
        F.min("conv_id").alias("top"), F.every(F.expr("turns = all_turns")).alias("is_leaf"),
        *(F.first(name).alias(f"node_{name}") for name in DIGEST)).write.parquet(path)
    nodes = spark.read.parquet(path)
    differs = F.expr(" or ".join(f"{name} <> node_{name}" for name in DIGEST))
    return rebuilt.join(nodes, node).select(
        "conv_id", F.col("turns").alias("depth"), "top", "is_leaf", F.expr("turns = all_turns").alias("is_last"), "size",
        (F.col("bytes") - F.col("size")).alias("bytes_above"), differs.alias("differs"))


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each node (``top``, ``depth``), joined by commas.

    A digest can only be taken from first to last byte, so all tasks write their part of
    the list as text before one goes through the pieces of a node.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            top, depth, conversation = (batch.column(name).to_numpy() for name in ("top", "depth", "conv_id"))
            starts = np.append(0, np.flatnonzero((top[1:] != top[:-1]) | (depth[1:] != depth[:-1])) + 1)
            written = list(map(str, conversation.tolist()))
            yield pa.RecordBatch.from_pydict({
                "top": top[starts], "depth": depth[starts], "first": conversation[starts],
                "piece": [",".join(written[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)])]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for top, depth, piece in zip(*(batch.column(name).to_pylist() for name in ("top", "depth", "piece"))):
                if (top, depth) == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if node else []
                    node, state = (top, depth), hashlib.sha256()
                state.update(piece.encode())
            if done:
                yield digest_batch(done)
        if node:
            yield digest_batch([(node, state.hexdigest())])

    order = ["top", "depth", "conv_id"]
    pieces = (members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(write, "top long, depth long, first long, piece string"))
    return (pieces.repartition("top", "depth").sortWithinPartitions("top", "depth", "first")
            .mapInArrow(digest, "top long, depth long, ends_sha256 string"))


def digest_batch(done: list[tuple[tuple[int, int], str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"top": [top for (top, _), _ in done], "depth": [depth for (_, depth), _ in done],
                                       "ends_sha256": [digest for _, digest in done]})


def prefix_trie(conversations: DataFrame, base: Column | None = None, head_turns: Column | None = None) -> DataFrame:
    """One row for each node of the prefix tree of rebuilt conversations.

    ``base`` and ``head_turns``, made from ``conv_id``, name the conversation whose
    first turns replace the own ones, and how many do; by default none.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` of the subtree; ``saved_tokens``, the
    text bytes in the subtree that need no second computation; ``ends_sha256`` over
    the ids of conversations that end at the node.
    """
    spark = conversations.sparkSession
    base = F.col("conv_id") if base is None else base
    head_turns = F.lit(0) if head_turns is None else head_turns
    for attempt in count():
        bases = factors(attempt)
        turns = fingerprinted_turns(conversations, bases)
        plan_path, rebuilt_path, placed_path = (work_path(spark, name) for name in ("rebuilding_plan", "rebuilt_turns", "placed_turns"))
        rebuilding_plan(turns, base, head_turns).write.parquet(plan_path)
        plan = spark.read.parquet(plan_path)
        rebuilt_turns(turns, plan, bases).write.parquet(rebuilt_path)
        placed_turns(spark.read.parquet(rebuilt_path)).write.parquet(placed_path)
        placed = spark.read.parquet(placed_path)
        if not placed.where("differs").head(1):
            break

    # Above some depth a conversation is in nodes of smaller ids; from there on down it is the smallest of its own.
    shared = F.expr("top <> conv_id")
    carried = placed.groupBy("conv_id").agg(
        F.sum(F.when(shared, F.col("size")).otherwise(0)).alias("shared_bytes"),
        F.max(F.when(shared, F.struct("depth", "top"))).alias("branch"),
        F.max(F.expr("cast(is_last and is_leaf and top = conv_id as long)")).alias("leaves"))
    nodes = placed.join(carried, "conv_id").groupBy("top", "depth").agg(
        F.count("*").alias("n_convs"), F.sum("leaves").alias("n_leaves"),
        F.sum(F.when(shared, F.col("shared_bytes") - F.col("bytes_above")).otherwise(0)).alias("saved_tokens"),
        F.max(F.when(~shared, F.col("branch"))).alias("branch"))

    root_id = plan.agg(F.min("conv_id")).first()[0]
    root = (plan.select("conv_id").join(carried, "conv_id", "left")
            .agg(F.count("*").alias("n_convs"), F.sum("leaves").alias("n_leaves"), F.sum("shared_bytes").alias("saved_tokens"))
            .where("n_convs > 0")
            .select(F.lit(root_id).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long"), "n_convs",
                    F.coalesce("n_leaves", F.lit(1)), F.coalesce("saved_tokens", F.lit(0))))
    parent = (F.when(F.col("depth") == 1, F.lit(root_id)).when(F.col("branch.depth") == F.col("depth") - 1, F.col("branch.top"))
              .otherwise(F.col("top")))
    nodes = nodes.select("top", "depth", parent.alias("parent_conv_id"), "n_convs", "n_leaves", "saved_tokens").union(root)
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("top"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    without_turns = plan.where("all_turns = 0").select(F.lit(root_id).cast("long").alias("top"), F.lit(0).cast("long").alias("depth"), "conv_id")
    digests = id_digests(placed.where("is_last").select("top", "depth", "conv_id").union(without_turns))
    return (nodes.join(children, ["top", "depth"], "left").join(digests, ["top", "depth"], "left")
            .select(F.col("top").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
