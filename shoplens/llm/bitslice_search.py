"""Exact top-k inner-product search over a bit-sliced index.

Vector components are quantised to integers. For a block of vectors the index
holds, for each component and each binary digit, one bitmap over the block's
rows. The scores of all rows of a block are then sums of such bitmaps: they are
added with bitwise logic, 64 rows to a machine word, and the result is again one
bitmap for each binary digit of the score. The best rows are picked from the most
significant digit down; where more rows than wanted agree in every digit, the
smallest ids win. All digits take part, so scores and ranks are exact.

Queries are spread over the index in blocks as well: every pair of a query
block and an index block is one piece of work with one small result, and no
task or driver holds all queries or all vectors.

Defined results: vectors that are null, or hold null or non-finite components,
and rows without an id take no part; shorter vectors count as padded with
zeros; of several rows with one id the smallest vector counts; fewer than k
other vectors give fewer ranks; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one index block, and queries searched together.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 512
#: Query blocks that one task holds against an index block; more queries make more tasks, not longer ones.
QUERY_BLOCKS_AT_ONCE = 8

_INDEX_SCHEMA = "block long, components int, digits int, lowest long, ids binary, bitmaps binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as rows, shorter ones padded with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def build_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Index one block of (block, id, vector)."""
    rows = rows.sort_values("id")
    values = matrix(rows["vector"])
    lowest = int(values.min(initial=0))
    digits = max(int(values.max(initial=0)) - lowest, 1).bit_length()
    words = -(-len(rows) // 64)
    shifted = np.zeros((words * 64, values.shape[1]), np.int64)
    shifted[:len(rows)] = values - lowest
    bits = np.stack([(shifted >> d & 1).astype(np.uint8) for d in range(digits)], axis=1)  # rows, digits, components
    bitmaps = np.packbits(bits.transpose(2, 1, 0), axis=2, bitorder="little")
    return pd.DataFrame([[rows["block"].iloc[0], values.shape[1], digits, lowest,
                          rows["id"].to_numpy(np.int64).tobytes(), bitmaps.tobytes()]],
                        columns=["block", "components", "digits", "lowest", "ids", "bitmaps"])


def add_bitmaps(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of one binary digit row by row: the digit of the sums, and the bitmaps to carry to the next."""
    carried = [planes[:0]]
    while len(planes) > 1:
        third = max(len(planes) // 3, 1)
        a, b = planes[:third], planes[third:2 * third]
        differ, carry = a ^ b, a & b
        if len(planes) > 2:
            c = planes[2 * third:3 * third]
            carry |= differ & c
            differ ^= c
        carried.append(carry)
        planes = np.concatenate([differ, planes[3 * third:]])
    return planes[0], np.concatenate(carried)


def score_bitmaps(query: np.ndarray, bitmaps: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The binary digits of all rows' scores, lowest first, and what the query's negative components left out.

    ``bitmaps`` holds each component's digits and, at index 1, their complements,
    which a negative component adds in place of subtracting.
    """
    digits, size = bitmaps.shape[2], np.abs(query)
    left_out = -int(size[query < 0].sum()) * ((1 << digits) - 1)
    sign = (query < 0).astype(int)
    bits = int(size.max(initial=0)).bit_length()
    with_bit = [np.flatnonzero(size >> b & 1) for b in range(bits)]
    result, carried = [], bitmaps[0, 0, :0]
    weight = 0
    while weight < bits + digits - 1 or len(carried):
        terms = [bitmaps[sign[d], d, weight - b] for b, d in enumerate(with_bit) if 0 <= weight - b < digits]
        planes = np.concatenate([carried, *terms])
        if len(planes):
            total, carried = add_bitmaps(planes)
            result.append(total)
        else:
            result.append(np.zeros(bitmaps.shape[3], np.uint64))
        weight += 1
    return result, left_out


def best_rows(score: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows with the k highest scores; among equal ones at the end those that come first."""
    chosen, equal, wanted = np.zeros_like(candidates), candidates, k
    for digit in reversed(score):
        higher = equal & digit
        count = int(np.bitwise_count(higher).sum())
        if count > wanted:
            equal = higher
        else:
            chosen, wanted, equal = chosen | higher, wanted - count, equal & ~digit
            if not wanted:
                break
    ties = np.flatnonzero(np.unpackbits(equal.view(np.uint8), bitorder="little"))[:wanted]
    return np.concatenate([np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little")), ties])


def search_block(queries: Iterator[tuple[int, np.ndarray]], block: pd.Series, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, id, score) of each query's best rows of one index block."""
    ids = np.frombuffer(block["ids"], np.int64)
    plain = np.frombuffer(block["bitmaps"], np.uint64).reshape(block["components"], block["digits"], -1)
    bitmaps, lowest = np.stack([plain, ~plain]), int(block["lowest"])
    filled = np.zeros(plain.shape[2] * 64, np.uint8)
    filled[:len(ids)] = 1
    everyone = np.packbits(filled, bitorder="little").view(np.uint64)
    for query_id, vector in queries:
        query = np.zeros(block["components"], np.int64)
        query[:len(vector)] = vector[:len(query)]
        candidates, own = everyone.copy(), np.searchsorted(ids, query_id)
        if own < len(ids) and ids[own] == query_id:
            candidates[own // 64] &= ~np.uint64(1 << int(own) % 64)
        score, left_out = score_bitmaps(query, bitmaps)
        constant = left_out + lowest * int(query.sum())
        for row in best_rows(score, candidates, k).tolist():
            found = sum(int(digit[row // 64] >> np.uint64(row % 64) & np.uint64(1)) << d for d, digit in enumerate(score))
            yield query_id, int(ids[row]), found + constant


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: int, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """The k best other vectors of every row that ``is_query`` (over the column ``id``) selects.

    Components are quantised to ``floor(scale * x)`` and the score is the
    integer inner product. Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"))
            .select("id", quantised(F.col("vector"), scale).alias("vector")))
    count, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(-(-count // BLOCK_VECTORS), 1), max(-(-asked // BLOCK_QUERIES), 1)

    def dealt(frame: DataFrame, parts: int) -> DataFrame:
        return frame.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)))

    def pack(queries: pd.DataFrame) -> pd.DataFrame:
        values = matrix(queries["vector"])
        return pd.DataFrame([[queries["block"].iloc[0] // QUERY_BLOCKS_AT_ONCE, values.shape[1],
                              queries["id"].to_numpy(np.int64).tobytes(), values.tobytes()]],
                            columns=["part", "width", "query_ids", "queries"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                query_ids = np.frombuffer(pair["query_ids"], np.int64)
                queries = np.frombuffer(pair["queries"], np.int64).reshape(len(query_ids), pair["width"])
                yield pd.DataFrame(search_block(zip(query_ids.tolist(), queries), pair, k),
                                   columns=["query_id", "vec_id", "score"])

    index = dealt(rows, blocks).groupBy("block").applyInPandas(build_block, _INDEX_SCHEMA)
    packed = (dealt(rows.where(is_query), query_blocks).groupBy("block")
              .applyInPandas(pack, "part long, width int, query_ids binary, queries binary"))
    parts = -(-query_blocks // QUERY_BLOCKS_AT_ONCE)
    pairs = (packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["block", "part"]))
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
