"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

A piece of ``length`` tokens belongs to the class ``capacity // length``, the
number of such pieces that fit one sequence, and every sequence of a class is
filled with exactly that many pieces. Which sequence a piece joins depends only
on how many of its class came before it, so workers pack their own partitions
without a shuffle and without knowing lengths ahead.

Classes of long pieces would waste most (one piece of 1100 tokens fills little
more than half of 2048), so documents are first cut at the capacity and then at
its half, quarter and eighth: these pieces fill their sequences completely, and
only the rest below an eighth, one for each document, leaves padding.

At the end of a partition every class has one sequence that is not full. Their
pieces are laid end to end, cut at the capacity, and the last stretch at powers
of two, which need no padding.

Defined results: a null or empty text is a document of the end token alone;
documents of any length are packed whole; repeated rows are packed once for
each row; an empty table gives no rows. Columns other than the two named ones
are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .chunk_cache import encoded_documents, word_cache

CAPACITY = 2048
END_ID = 1
#: Documents are cut at the capacity divided by 1, 2, 4 and so on up to this number.
SMALLEST_CUT = 8
#: Sequence numbers of one partition; the partition's number stands above them.
SEQUENCES_PER_PARTITION = 1 << 40
#: Pieces sent to Spark at once.
ROWS_AT_ONCE = 4096


class Piece(NamedTuple):
    key: object
    start: int
    document_tokens: int
    ids: np.ndarray


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """The piece lengths of a document: whole capacities, then at most one half, quarter and eighth, then the rest."""
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    for parts in (2, 4, 8):
        if parts <= SMALLEST_CUT and rest >= capacity // parts > 0:
            lengths.append(capacity // parts)
            rest -= capacity // parts
    return lengths + [rest] * (rest > 0)


def fill_classes(pieces: Iterator[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Sequences of pieces: full ones class by class, then those made of what was left."""
    open_sequences: dict[int, list[Piece]] = {}
    for piece in pieces:
        fixed_count = capacity // len(piece.ids)
        members = open_sequences.setdefault(fixed_count, [])
        members.append(piece)
        if len(members) == fixed_count:
            yield open_sequences.pop(fixed_count)
    yield from lay_end_to_end([p for members in open_sequences.values() for p in members], capacity)


def lay_end_to_end(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill sequences with pieces cut wherever one ends: at the capacity, and the last tokens at powers of two."""
    left = sum(len(p.ids) for p in pieces)
    room, sequence = 0, []
    for piece in pieces:
        while len(piece.ids):
            if not room:
                room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
            part = piece._replace(ids=piece.ids[:room])
            piece = piece._replace(start=piece.start + len(part.ids), ids=piece.ids[room:])
            sequence.append(part)
            room -= len(part.ids)
            left -= len(part.ids)
            if not room:
                yield sequence
                sequence = []


def pack_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pack all documents; one row for each piece.

    Columns: the document's id, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` unless ``with_ids`` is off.
    """
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField(id_column, documents.schema[id_column].dataType),
                         *(StructField(name, LongType()) for name in numbers)])
    if with_ids:
        schema.add("ids", ArrayType(IntegerType()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for key, ids in encoded_documents(batches, word_cache(tokenizer_path), end_id):
            start = 0
            for length in cut_lengths(len(ids), capacity):
                yield Piece(key, start, len(ids), ids[start:start + length])
                start += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = batches_first_key_type(batches)
        if first is None:
            return
        key_type, batches = first
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        rows: list[tuple] = []
        for sequence in fill_classes(pieces(batches), capacity):
            offset = 0
            for key, start, tokens, ids in sequence:
                rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, sequence_id,
                             offset, ids))
                offset += len(ids)
            sequence_id += 1
            if len(rows) >= ROWS_AT_ONCE:
                yield piece_batch(rows, key_type, schema.names)
                rows = []
        if rows:
            yield piece_batch(rows, key_type, schema.names)

    return documents.select(id_column, text_column).mapInArrow(pack, schema)


def batches_first_key_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]] | None:
    """The Arrow type of the first column and all batches, or None if there are none."""
    first = next(batches, None)
    if first is None:
        return None

    def every() -> Iterator[pa.RecordBatch]:
        yield first
        yield from batches
    return first.column(0).type, every()


def piece_batch(rows: list[tuple], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    """Rows as an Arrow batch with the named columns; ids come last and may be left out."""
    columns = list(zip(*rows))
    arrays = [pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
    if len(names) == 8:
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in columns[7]])])
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.concatenate(columns[7]), pa.int32())))
    return pa.RecordBatch.from_arrays(arrays, names)
