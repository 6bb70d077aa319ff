"""Best-fit-decreasing packing of tokenised documents into id matrices for training.

Each worker gathers whole documents up to a fixed number of tokens and packs
them together: documents longer than the capacity are cut into full sequences
and a rest, the rests are taken longest first, and each goes to the sequence
with the least room that still holds it. A segment tree over room sizes finds
that sequence in steps that depend on the capacity alone.

One result row is one training sequence: the padded ids, the cumulative lengths
of its segments, and position ids that restart at every segment, with the
documents and the positions in them from which the segments come.

Defined results: a null or empty text is a document of the end token alone; no
token is dropped, whatever a document's length; repeated rows are packed once
for each row; an empty table gives no rows. Columns other than the two named
ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from .harmonic_packing import SEQUENCES_PER_PARTITION, batches_first_key_type
from .chunk_cache import encoded_documents, word_cache

CAPACITY = 2048
END_ID = 1
PAD_ID = 0
#: Tokens that a worker packs together; bounds its memory.
TOKENS_AT_ONCE = 2_000_000


class Segment(NamedTuple):
    key: object
    start: int
    ids: np.ndarray


class RoomTree:
    """Counts of sequences by the room left in them; a segment tree for the next room size at or above a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def least_room(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that some sequence has."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: what is larger lies beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        return node - self.leaves


def best_fit(segments: list[Segment], capacity: int) -> list[list[Segment]]:
    """Pack segments, longest first, each where it leaves the least room. Ties keep their order."""
    tree, with_room = RoomTree(capacity), {}
    sequences: list[list[Segment]] = []
    for segment in sorted(segments, key=lambda s: -len(s.ids)):
        length = len(segment.ids)
        room = tree.least_room(length)
        if room is None:
            room, number = capacity, len(sequences)
            sequences.append([])
        else:
            number = with_room[room].pop()
            tree.change(room, -1)
        sequences[number].append(segment)
        if room > length:
            with_room.setdefault(room - length, []).append(number)
            tree.change(room - length, 1)
    return sequences


def pack_matrices(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                  capacity: int = CAPACITY, end_id: int = END_ID, pad_id: int = PAD_ID) -> DataFrame:
    """Pack all documents; one row for each sequence.

    Columns: ``sequence_id``, ``input_ids`` (``capacity`` ids, padded with
    ``pad_id``), ``cumulative_lengths`` (0, then the end of each segment),
    ``position_ids`` (0, 1, ... within each segment; 0 in the padding),
    ``document_ids`` and ``document_starts`` (for each segment). ``input_ids``
    and ``position_ids`` are little-endian 32-bit integers in one binary value,
    which training code reads without parsing.
    """
    key_array = ArrayType(documents.schema[id_column].dataType)
    schema = StructType([
        StructField("sequence_id", LongType()), StructField("input_ids", BinaryType()),
        StructField("cumulative_lengths", ArrayType(IntegerType())), StructField("position_ids", BinaryType()),
        StructField("document_ids", key_array), StructField("document_starts", ArrayType(LongType()))])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Segment]]:
        segments, tokens = [], 0
        for key, ids in encoded_documents(batches, word_cache(tokenizer_path), end_id):
            segments += [Segment(key, k, ids[k:k + capacity]) for k in range(0, len(ids), capacity)]
            tokens += len(ids)
            if tokens >= TOKENS_AT_ONCE:
                yield segments
                segments, tokens = [], 0
        if segments:
            yield segments

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = batches_first_key_type(batches)
        if first is None:
            return
        key_type, batches = first
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for segments in windows(batches):
            sequences = best_fit(segments, capacity)
            yield matrix_batch(sequences, sequence_id, key_type, schema.names, capacity, pad_id)
            sequence_id += len(sequences)

    return documents.select(id_column, text_column).mapInArrow(pack, schema)


def matrix_batch(sequences: list[list[Segment]], first_id: int, key_type: pa.DataType, names: list[str],
                 capacity: int, pad_id: int) -> pa.RecordBatch:
    """Sequences as an Arrow batch of padded ids, segment bounds and positions."""
    ids = np.full((len(sequences), capacity), pad_id, "<i4")
    positions = np.zeros((len(sequences), capacity), "<i4")
    count = np.arange(capacity, dtype=np.int32)
    bounds = []
    for row, sequence in enumerate(sequences):
        ends = [0]
        for segment in sequence:
            start, end = ends[-1], ends[-1] + len(segment.ids)
            ids[row, start:end] = segment.ids
            positions[row, start:end] = count[:end - start]
            ends.append(end)
        bounds.append(ends)
    row_ends = pa.py_buffer((np.arange(len(sequences) + 1) * ids.itemsize * capacity).astype(np.int32))

    def binary(matrix: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(matrix), [None, row_ends, pa.py_buffer(matrix)])

    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(first_id, first_id + len(sequences))),
        binary(ids),
        pa.array(bounds, pa.list_(pa.int32())),
        binary(positions),
        pa.array([[s.key for s in sequence] for sequence in sequences], pa.list_(key_type)),
        pa.array([[s.start for s in sequence] for sequence in sequences], pa.list_(pa.int64()))], names)


def write_matrices(packed: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet to a new folder that all machines share."""
    packed.write.parquet(path)
