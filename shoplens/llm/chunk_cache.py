"""What is known of a text's chunks, worked out once for each distinct chunk of a process.

A corpus repeats most of its words. Texts are cut into chunks at places where
they do not affect each other, each distinct chunk is treated once per worker
process, and a text's results are gathered with numpy. Token ids found this way
equal those of encoding every text as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Bytes of distinct chunks a process keeps before it starts afresh; bounds its memory.
MAX_BYTES = 64_000_000
#: What a kept chunk takes besides its characters: its number, its place in the table and its results.
CHUNK_BYTES = 150
#: Characters encoded at once; bounds the temporary arrays.
SLICE_CHARS = 2_000_000

# Characters that str.split() takes for white space and Unicode does not.
_SEPARATOR_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
_UNICODE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class _Numbering(dict):
    """Gives each new key the next number and remembers which keys are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def split_words(text: str) -> list[str]:
    """Cut a text at Unicode white space, for tokenizers that drop it."""
    if any(c in text for c in _SEPARATOR_CONTROLS):
        return [w for w in _UNICODE_SPACE.split(text) if w]
    return text.split()


class ChunkCache:
    """Numbers the distinct chunks of texts; subclasses keep what they work out for each chunk once."""

    def __init__(self, split: Callable[[str], list[str]], max_bytes: int = MAX_BYTES):
        self.split, self.max_bytes = split, max_bytes
        self.clear()

    def clear(self) -> None:
        self.numbers, self.bytes = _Numbering(), 0

    def add(self, chunks: list[str]) -> None:
        """Work out what is kept for new chunks, whose numbers follow those of all before."""
        raise NotImplementedError

    def number(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chunk numbers of all texts one after another, and the number of chunks of each text."""
        if self.bytes > self.max_bytes:
            self.clear()
        number, rows, counts = self.numbers.__getitem__, [np.empty(0, np.int64)], np.empty(len(texts), np.int64)
        for k, text in enumerate(texts):
            chunks = self.split(text)
            counts[k] = len(chunks)
            rows.append(np.fromiter(map(number, chunks), np.int64, len(chunks)))
        new, self.numbers.new = self.numbers.new, []
        if new:
            self.bytes += CHUNK_BYTES * len(new) + sum(map(len, new))
            self.add(new)
        return np.concatenate(rows), counts


class TokenCache(ChunkCache):
    """Encodes texts by their chunks.

    ``encode_chunks`` turns a list of chunks into a list of id lists;
    ``split`` cuts a text into chunks that may be encoded apart.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[Sequence[int]]],
                 split: Callable[[str], list[str]], max_bytes: int = MAX_BYTES):
        super().__init__(split, max_bytes)
        self.encode_chunks = encode_chunks

    def clear(self) -> None:
        super().clear()
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def add(self, chunks: list[str]) -> None:
        encoded = self.encode_chunks(chunks)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.int32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        row, counts = self.number(texts)
        lengths = self.lengths[row]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        return self.ids[ranges(self.starts[row], lengths)], total[ends] - total[ends - counts]


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``chars`` characters."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encoded_documents(batches: Iterator[pa.RecordBatch], cache: TokenCache,
                      end_id: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each document's key and ids with ``end_id`` after them, from batches of (key, text). Null texts are empty."""
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
        for start, end in slices(texts):
            ids, counts = cache.encode(texts[start:end])
            position = 0
            for key, count in zip(keys[start:end], counts.tolist()):
                yield key, np.append(ids[position:position + count], np.int32(end_id))
                position += count


_CACHES: dict[str, TokenCache] = {}


def word_cache(path: str) -> TokenCache:
    """The process's cache for a ``tokenizers`` file whose tokenizer drops white space.

    Strings of special tokens inside a text count as ordinary text, and none
    are added.
    """
    if path not in _CACHES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        _CACHES[path] = TokenCache(
            lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)], split_words)
    return _CACHES[path]
