"""Gradient-boosted regression trees on squared loss, trained in one barrier job.

A boosting round by Spark jobs costs a third of a second of scheduling however
few the rows, so a thousand rounds take minutes. Here every task keeps its share
of the rows as one-byte bin numbers, and the tasks add up their gradient
histograms once per tree level. All tasks then choose the same splits, so only
histograms ever move, and the model does not depend on how the rows are dealt (but
for rounding). A lost task restarts the whole job, which is deterministic.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .task_sums import TaskSums, shared_folder, task_count

# Tasks get this module's code with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
BLOCK = 16384
CELL_BITS = 12
CELLS = 1 << CELL_BITS
PACKED = 5
MANY_ROWS = 50_000
TREE_SCHEMA = ("base double, tree int, feature array<int>, threshold array<double>, "
               "leaf array<double>, gain array<double>")


@dataclass(frozen=True)
class Settings:
    """``patience`` rounds without a lower holdout loss end the training; None trains every tree."""

    n_trees: int = 1000
    learning_rate: float = 0.03
    max_depth: int = 5
    min_rows: int = 20
    patience: int | None = None


def subtrees(node: int, inner: int) -> list[int]:
    """Numbers of a node and those below it: itself, its left subtree, its right subtree."""
    return [node, *subtrees(2 * node + 1, inner), *subtrees(2 * node + 2, inner)] if node < inner else []


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: inner nodes in level order, a row goes right when it exceeds the threshold."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.leaf)

    @cached_property
    def tests(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs of feature and threshold, and which of them each node takes.

        Nodes stand in the order root, left subtree, right subtree.
        """
        nodes = subtrees(0, self.feature.shape[1])
        pairs = np.stack([self.feature[:, nodes].ravel(), self.threshold[:, nodes].ravel()])
        pairs, number = np.unique(pairs, axis=1, return_inverse=True)
        return pairs, number.reshape(len(self.leaf), -1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows of features; a missing value counts as the largest.

        Every different test is made once for all rows. A tree then takes its tests'
        results and drops, for each row, the half of them that the row doesn't reach.
        """
        out = np.full(len(x), self.base)
        (features, thresholds), number = self.tests
        for i in range(0, len(x), BLOCK):
            columns = np.where(np.isnan(x[i:i + BLOCK]), np.inf, x[i:i + BLOCK]).T
            passed = np.stack([columns[int(f)] > t for f, t in zip(features, thresholds)]).view(np.uint8) * np.uint8(255)
            for own, leaf in zip(number, self.leaf):
                left, node = passed[own], np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(leaf)))
                while len(left):
                    right, half = left[0], len(left) // 2
                    node = 2 * node + (right & 1)
                    left = left[1:half + 1] ^ ((left[1:half + 1] ^ left[half + 1:]) & right)
                out[i:i + BLOCK] += leaf[node]
        return out

    def transform(self, df: DataFrame, features: str = "tree_x") -> DataFrame:
        """Add ``prediction`` from the feature array."""
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for x in batches:
                yield pd.Series(self.predict(np.stack(x.to_list())) if len(x) else [], dtype="float64")

        return df.withColumn("prediction", F.pandas_udf(score, "double")(features))


def bin_edges(rows: DataFrame, features: str, width: int) -> list[np.ndarray]:
    """Up to ``BINS - 1`` thresholds per feature, from approximate quantiles over all rows."""
    at = [i / (BINS - 1) for i in range(BINS - 1)]
    found = rows.agg(*[F.percentile_approx(F.col(features)[j], at, 10000) for j in range(width)]).first()
    return [np.unique([v for v in edges or [] if math.isfinite(v)]) for edges in found]


def best_splits(total: np.ndarray, count: np.ndarray, min_rows: int):
    """Per node the feature, bin and gain of its best split, with the sums and counts of both sides.

    ``total`` and ``count`` are (node, feature, bin) histograms. A node without a
    useful split keeps all rows on its left side (bin ``BINS``) and has gain 0.
    """
    nodes = np.arange(len(total))
    left, n_left = total.cumsum(axis=2), count.cumsum(axis=2)
    whole, n = left[:, :1, -1:], n_left[:, :1, -1:]
    right, n_right = whole - left, n - n_left
    gain = (left ** 2 / np.maximum(n_left, 1) + right ** 2 / np.maximum(n_right, 1) - whole ** 2 / np.maximum(n, 1))
    gain[(n_left < min_rows) | (n_right < min_rows)] = 0.0
    flat = gain.reshape(len(total), -1)
    best = flat.argmax(axis=1)
    feature, cut = np.divmod(best, BINS)
    found = flat[nodes, best] > 1e-12
    mean = (whole / np.maximum(n, 1))[:, 0, 0]
    means = np.stack([np.where(found, (side / np.maximum(size, 1))[nodes, feature, cut], mean)
                      for side, size in ((left, n_left), (right, n_right))], axis=1)
    return np.where(found, feature, 0), np.where(found, cut, BINS), np.where(found, flat[nodes, best], 0.0), means


def bundles(codes: np.ndarray, most: int = CELLS, order: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features put together where their bins meet in at most ``most`` ways, as calendar features of one day do.

    Each bundle is the cell of every row and, with one row a feature, the number
    ``feature * BINS + bin`` of every cell. ``codes`` has one row a feature; a feature
    joins the first bundle with room for it, in the given ``order``.
    """
    found = []
    for feature in order or range(len(codes)):
        code = codes[feature]
        for i, (cell, slots) in enumerate(found):
            joint = cell * np.int64(BINS) + code
            met = np.flatnonzero(np.bincount(joint, minlength=slots.shape[1] * BINS))
            if len(met) <= most:
                number = np.zeros(slots.shape[1] * BINS, dtype=np.int32)
                number[met] = np.arange(len(met))
                found[i] = number[joint], np.vstack([slots[:, met // BINS], feature * BINS + met % BINS])
                break
        else:
            found.append((code.astype(np.int32), feature * BINS + np.arange(BINS)[None]))
    return found


def bundling_order(codes: np.ndarray) -> list[int]:
    """The order with the fewest bundles among those that move one feature to the end, judged by enough rows to meet most cells."""
    every, some = range(len(codes)), codes[:, ::max(1, codes.shape[1] // (8 * CELLS))]
    orders = [[f for f in every if f != last] + [last] for last in reversed(every)]
    return min(orders, key=lambda order: len(bundles(some, order=order)))


def pack(found: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The rows' cells of ``PACKED`` bundles to a number, so that one look-up fetches all of them."""
    words = []
    for i in range(0, len(found), PACKED):
        word = found[i][0].astype(np.int64)
        for j, (cell, _) in enumerate(found[i + 1:i + PACKED], 1):
            word |= cell.astype(np.int64) << (j * CELL_BITS)
        words.append(word)
    return words


def histograms(found: list[tuple[np.ndarray, np.ndarray]], words: list[np.ndarray], node: np.ndarray,
               residual: np.ndarray | None, nodes: int, width: int, chosen: np.ndarray | None = None,
               counted: bool = True) -> np.ndarray:
    """Sums of the residual, if given, and row counts, if ``counted``, per node, feature and bin.

    ``found`` are the rows' bundles and ``words`` their packed cells. ``node`` and
    ``residual`` are those of all rows; only the ``chosen`` ones are added up, or
    all. Rows are taken in blocks that stay in the processor's cache.
    """
    kinds = (residual is not None) + counted
    strides = [slots.shape[1] for _, slots in found]
    sums = [np.zeros((kinds, nodes * cells)) for cells in strides]
    n, block = len(node if chosen is None else chosen), max(BLOCK, 2 * nodes * max(strides))
    for i in range(0, n, block):
        at = slice(i, i + block) if chosen is None else chosen[i:i + block]
        own_node = node[at].astype(np.int64) if nodes > 1 else None
        weights = None if residual is None else residual[at]
        for w, word in enumerate(words):
            word = word[at]
            for j, cells in enumerate(strides[w * PACKED:(w + 1) * PACKED]):
                own = word >> (j * CELL_BITS)
                own &= (1 << CELL_BITS) - 1
                if nodes > 1:
                    own += own_node * cells
                total = sums[w * PACKED + j]
                if weights is not None:
                    total[0] += np.bincount(own, weights, nodes * cells)
                if counted:
                    total[-1] += np.bincount(own, minlength=nodes * cells)
    both = np.zeros((kinds, nodes, width * BINS))
    for total, (_, slots) in zip(sums, found):
        total = total.reshape(kinds, nodes, -1)
        for slot in slots:
            first = slot[0] // BINS * BINS
            if len(slots) == 1:
                both[:, :, first:first + BINS] = total
            else:
                start = np.arange(kinds * nodes)[:, None] * BINS
                both[:, :, first:first + BINS] = np.bincount(
                    (start + (slot - first)).ravel(), total.ravel(), kinds * nodes * BINS).reshape(kinds, nodes, BINS)
    return both.reshape(kinds, nodes, width, BINS)


def both_halves(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Histograms one level deeper, given those of the split nodes and of the smaller half of each."""
    return np.stack([whole - part, part], axis=2).reshape(len(whole), -1, *whole.shape[2:])


def descend(codes: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray,
            small_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' nodes one level deeper, and which rows are in the smaller half of their split node.

    A row goes right of its parent where the bin of the parent's feature exceeds its
    cut. The halves of node ``i`` are ``2 * i``, the larger one, and ``2 * i + 1``. ``codes``
    has one row a feature. Each split node is compared with all rows of a block: on bytes
    that is far quicker than looking up every row's own feature.
    """
    below, small = np.empty_like(node), np.zeros(len(node), dtype=bool)
    parents = [(parent, codes[feature[parent]], np.uint8(cut[parent]), np.greater if small_right[parent] else np.less_equal)
               for parent in np.flatnonzero(cut < BINS).tolist()]
    here, half = np.empty((2, 4 * BLOCK), dtype=bool)
    for i in range(0, len(node), 4 * BLOCK):
        block = slice(i, i + 4 * BLOCK)
        at, own = node[block], small[block]
        for parent, code, limit, in_half in parents:
            in_half(code[block], limit, out=half[:len(at)])
            if len(cut) > 1:
                np.equal(at, parent, out=here[:len(at)])
                half &= here
            own |= half[:len(at)]
        np.add(at, at, out=below[block])
        below[block] += own
    return below, small


def grow(codes: np.ndarray, label: np.ndarray, holdout: np.ndarray, edges: list[np.ndarray],
         settings: Settings, add_up: Callable[[np.ndarray], np.ndarray]) -> Iterator[dict]:
    """Yield the trees, given this task's rows (bin numbers, labels, holdout marks) and the sum over all tasks."""
    width, n_train = len(edges), int((~holdout).sum())
    order = np.argsort(holdout, kind="stable")  # rows to learn from come first
    codes, label = np.ascontiguousarray(codes[order].T), label[order]
    sums = add_up(np.array([label[:n_train].sum(), n_train, len(label) - n_train]))
    base, has_holdout, many = sums[0] / max(sums[1], 1), sums[2] > 0, sums[1] >= MANY_ROWS
    residual = label - base
    learned = codes[:, :n_train]
    learned = bundles(learned, CELLS, bundling_order(learned)) if many else bundles(learned, 0)
    words = pack(learned)
    top = np.zeros(len(label), dtype=np.min_scalar_type(2 ** settings.max_depth))
    # All trees start from the same rows, so these are counted once.
    top_count = add_up(histograms(learned, words, top[:n_train], None, 1, width).ravel()).reshape(1, width, BINS)
    best, best_at, trees, top_total = math.inf, 0, [], None
    while True:
        loss = add_up(np.array([(residual[n_train:] ** 2).sum()]))[0] if settings.patience else 0.0
        if trees and loss < best:
            best, best_at = loss, len(trees)
        stalled = settings.patience and has_holdout and trees and len(trees) - best_at >= settings.patience
        if len(trees) == settings.n_trees or stalled:
            break
        node, features, thresholds, gains = top, [], [], np.zeros(width)
        place = np.zeros(1, dtype=int)  # of each node in its level of the tree, from the left
        for level in range(settings.max_depth):
            if not level:
                if top_total is None:
                    top_total = add_up(histograms(learned, words, node[:n_train], residual[:n_train], 1, width, counted=False).ravel())
                    top_total = top_total.reshape(top_count.shape)
                both = np.stack([top_total, top_count])
            elif many:
                # The smaller half of each split node is added up; the other one is the rest of that node.
                part = add_up(histograms(learned, words, node[:n_train] >> 1, residual[:n_train], len(cut), width,
                                         np.flatnonzero(small[:n_train])).ravel())
                both = both_halves(both, part.reshape(both.shape))
            else:
                both = add_up(histograms(learned, words, node[:n_train], residual[:n_train], 2 ** level, width).ravel())
                both = both.reshape(2, 2 ** level, width, BINS)
            total, count = both
            feature, cut, gain, means = best_splits(total, count, settings.min_rows)
            np.add.at(gains, feature, gain)
            from_left = np.argsort(place)
            features += feature[from_left].tolist()
            thresholds += [float(edges[f][c]) if c < BINS else math.inf for f, c in zip(feature[from_left], cut[from_left])]
            left = np.where(np.arange(BINS) <= cut[:, None], count[np.arange(len(cut)), feature], 0).sum(axis=1)
            small_right = 2 * left >= count[:, 0].sum(axis=1)
            node, small = descend(codes, node, feature, cut, small_right)
            halves = np.stack([~small_right, small_right], axis=1).astype(int)  # the larger half, then the smaller: 1 is right
            place = (2 * place[:, None] + halves).ravel()
        leaf = settings.learning_rate * np.take_along_axis(means, halves, axis=1).ravel()
        residual -= leaf[node]
        if many:
            # A tree lowers the residuals of a leaf's rows alike, so their new sums follow from the leaf's counts.
            part = add_up(histograms(learned, words, node[:n_train] >> 1, None, len(cut), width,
                                     np.flatnonzero(small[:n_train])).ravel())
            leaf_count = both_halves(both[1:], part.reshape(both[1:].shape))[0]
            top_total = top_total - np.tensordot(leaf, leaf_count, 1)
        else:
            top_total = None
        trees.append({"base": base, "tree": len(trees), "feature": features, "threshold": thresholds,
                      "leaf": leaf[np.argsort(place)].tolist(), "gain": gains.tolist()})
    yield from trees[:best_at] if settings.patience and has_holdout else trees


def fit(rows: DataFrame, label: str, holdout: str, order: list[str], settings: Settings, features: str = "tree_x",
        rows_per_task: int = 200_000, side_by_side: int = 1) -> BoostedTrees:
    """Fit on the rows where ``holdout`` is false; the others only decide when to stop.

    ``features`` is an array column of equal lengths, ``order`` columns that
    identify a row. Labels must not be null. ``side_by_side`` models trained at the
    same time share the session's cores.
    """
    first = rows.select(F.size(features).alias("n")).first()
    if first is None:
        raise ValueError("no rows to learn from")
    edges = bin_edges(rows, features, first.n)
    tasks = task_count(rows, rows_per_task, side_by_side)
    shared = shared_folder(rows)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, labels, held = [np.empty((0, len(edges)), np.uint8)], [np.empty(0)], [np.empty(0, bool)]
        for b in batches:
            x = np.stack(b["x"].to_list())
            x = np.where(np.isnan(x), np.inf, x)
            codes.append(np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1).astype(np.uint8))
            labels.append(b["y"].to_numpy(float))
            held.append(b["held"].to_numpy(bool))
        sums = TaskSums(shared)
        trees = list(grow(np.concatenate(codes), np.concatenate(labels), np.concatenate(held), edges, settings, sums.add_up))
        sums.close()
        if BarrierTaskContext.get().partitionId() == 0:
            yield pd.DataFrame(trees)

    dealt = rows.repartition(tasks, *order).sortWithinPartitions(*order)
    trees = dealt.select(F.col(features).alias("x"), F.col(label).alias("y"), F.col(holdout).alias("held")) \
        .mapInPandas(train, TREE_SCHEMA, barrier=True).toPandas().sort_values("tree")
    column = {c: np.stack(trees[c].to_list()) for c in ("feature", "threshold", "leaf", "gain")}
    return BoostedTrees(float(trees["base"].iloc[0]), column["feature"], column["threshold"], column["leaf"],
                        column["gain"].sum(axis=0))
