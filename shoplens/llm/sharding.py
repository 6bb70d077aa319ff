"""Sharding by histogram sort: shards of near equal bytes, found before any row moves.

Rows are ordered by a 64-bit key whose upper part is a hash of the text and
whose lower part is a hash of the document id. Equal texts therefore stand next
to each other, and yet a text that a third of all rows share can still be cut.

To find where shards begin, candidate keys (probes) are set around every wanted
boundary, each partition counts the exact bytes and rows below every probe, and
the probes close in until each boundary is within the tolerance. A boundary
that can lie between two texts within ``GROUP_TOLERANCE`` of a shard is put
there, so copies share a shard wherever sizes allow. Then all rows are
exchanged once, in pieces smaller than a shard, and numbered: the histogram
already tells how many rows of a shard precede each piece.

Defined results: a null text has no bytes and checksum 0; repeated rows are
placed as rows of their own; an empty table gives no rows; shards stay empty
when there are fewer rows than shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

#: Bytes that each row counts besides its text.
ROW_BYTES = 8
#: The lower bits of a key come from the document id, the upper ones from the text.
ID_BITS = 24
#: A shard boundary may be off by this share of a shard.
TOLERANCE = 0.001
#: To keep equal texts together it may be off by this share.
GROUP_TOLERANCE = 0.02
#: Rows are exchanged in pieces of about this size, several to a shard.
PIECE_BYTES = 256 << 20
#: Probes set between the bounds of each boundary in one pass.
PROBES = 32

_KEYS = 1 << 64
_LOWEST = -(1 << 63)


class Known(NamedTuple):
    """Keys in order, with the exact bytes and rows below each; the first stands below and the last above all rows."""
    keys: list[int]
    bytes_below: np.ndarray
    rows_below: np.ndarray

    def around(self, target: float) -> tuple[int, int]:
        """The neighbouring places whose bytes enclose a target."""
        after = min(max(int(np.searchsorted(self.bytes_below, target)), 1), len(self.keys) - 1)
        return after - 1, after

    def nearest(self, target: float) -> int:
        return min(self.around(target), key=lambda k: abs(self.bytes_below[k] - target))


class Piece(NamedTuple):
    """A range of keys within one shard, with the shard's rows before it."""
    first_key: int
    shard: int
    rows_before: int


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shard_key(text: Column, document_id: Column) -> Column:
    """A key that sorts equal texts together and spreads the copies of one text."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(~low)).bitwiseOR(
        F.xxhash64(document_id.cast("string")).bitwiseAND(F.lit(low)))


def count_below(sized_keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact bytes and rows below each probe, over all rows of (key, size)."""
    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(size, place, batch["size"].to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pd.DataFrame({"place": some, "size": size[some], "n": rows[some]})

    counts = (sized_keys.mapInPandas(histogram, "place long, size long, n long")
              .groupBy("place").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas())
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    size[counts["place"]], rows[counts["place"]] = counts["size"], counts["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def next_probes(known: Known, target: float, shard_size: float) -> range:
    """Keys to count next for one shard boundary; none if a known key is near enough."""
    group = 1 << ID_BITS
    before, after = known.around(target)
    width = known.keys[after] - known.keys[before]
    off = abs(known.bytes_below[known.nearest(target)] - target)
    one_text = width <= group
    if (off <= (GROUP_TOLERANCE if width == group else TOLERANCE) * shard_size or width <= 1
            or known.rows_below[after] - known.rows_below[before] <= 1):
        return range(0)
    unit = 1 if one_text else group
    step = max(width // PROBES // unit * unit, unit)
    return range(known.keys[before] + step, known.keys[after], step)


def find_pieces(sized_keys: DataFrame, shards: int, pieces: int, total: int, rows: int) -> list[Piece]:
    """Cut the key range into ``shards`` parts of near equal bytes and each part into about ``pieces``."""
    known = Known([_LOWEST, _LOWEST + _KEYS], np.array([0, total]), np.array([0, rows]))
    targets = [total * s / shards for s in range(1, shards)]
    step = _KEYS // (shards * max(PROBES, 4 * pieces)) >> ID_BITS << ID_BITS  # keys are hashes, so nearly even
    probes = set(range(_LOWEST + step, _LOWEST + _KEYS, step))
    while probes:
        ordered = sorted(probes)
        size, count = count_below(sized_keys, np.array(ordered, np.int64))
        merged = dict(zip(known.keys, zip(known.bytes_below, known.rows_below))) | dict(zip(ordered, zip(size, count)))
        keys = sorted(merged)
        known = Known(keys, *np.array([merged[k] for k in keys], np.int64).T)
        probes = {key for t in targets for key in next_probes(known, t, total / shards)}
    cuts = [0, *(known.nearest(t) for t in targets), len(known.keys) - 1]
    found = []
    for shard, (first, end) in enumerate(zip(cuts, cuts[1:])):
        size = known.bytes_below[end] - known.bytes_below[first]
        places = {first} | {known.nearest(known.bytes_below[first] + size * k / pieces) for k in range(1, pieces)}
        found += [Piece(known.keys[k], shard, int(known.rows_below[k] - known.rows_below[first]))
                  for k in sorted(places) if first <= k < end]
    return found


def shard_documents(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Place every row in a shard from 0 to ``shards - 1``.

    Returns the id, the text, ``size`` in bytes, ``text_crc32``, ``shard`` and
    ``slot``, the row's gapless number in its shard.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.col("text")
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .select("id", "text", shard_key(text, F.col("id")).alias("key"), text_bytes(text).alias("size")))
    sized_keys = rows.select("key", "size").checkpoint()
    total, count = sized_keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = find_pieces(sized_keys, shards, max(-(-total // (shards * piece_bytes)), -(-4 * tasks // shards)),
                         total, count) if count else [Piece(_LOWEST, 0, 0)]
    first_keys, shard_of, rows_before = (np.array(x, np.int64) for x in zip(*pieces))

    @F.pandas_udf("piece long, shard int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(first_keys, keys.to_numpy(), side="right") - 1
        return pd.DataFrame({"piece": piece, "shard": shard_of[piece], "before": rows_before[piece]})

    in_piece = Window.partitionBy("place.piece").orderBy("key", "id")
    return (rows.withColumn("place", place("key"))
            .select(F.col("id").alias(id_column), F.col("text").alias(text_column), "size",
                    F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), "place.shard",
                    (F.col("place.before") + F.row_number().over(in_piece) - 1).cast("long").alias("slot")))
