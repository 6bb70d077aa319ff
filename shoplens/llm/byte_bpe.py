"""Byte-level BPE encoding and decoding of document columns.

A vocabulary comes as a rank file: one line for each token with its bytes in
base64 and its rank. The ``tokenizers`` library works on characters, so every
byte is written as one printable character; the merges are all pairs of tokens
whose joined bytes are a token, lowest rank first. Both directions are Arrow
column functions, so they apply to a column of any DataFrame and leave its
other columns alone.

Defined results: a null text encodes to null, an empty text to no ids, null
ids decode to null. Texts of any length are encoded whole. Rows do not depend
on each other, so repeated rows and empty tables need no care.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .chunk_cache import TokenCache, ranges, slices

#: How a text is split before bytes are merged; no token crosses these matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Of an encoding process: bytes of distinct chunks it keeps, and characters it encodes at once.
CACHE_BYTES = 16_000_000
SLICE_CHARS = 500_000

#: Documents decoded in one numpy pass; bounds the temporary arrays.
DECODED_AT_ONCE = 256

_SPACE_IN_SPACES = re.compile(r"\s \s")
_BEFORE_WORD = re.compile(r"(?= \S)")


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + n) for n in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_chunks(text: str) -> list[str]:
    """Cut a text before spaces that begin a match of the split pattern whatever stands before them."""
    if "\0" in text or _SPACE_IN_SPACES.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")


class Encoder:
    """Turns texts into the ids of one rank file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks, character = read_ranks(path), byte_characters()
        written = {token: "".join(character[b] for b in token) for token in ranks}
        merges = [(written[token[:k]], written[token[k:]]) for token in sorted(ranks, key=ranks.get)
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.tokenizer = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()}, merges=merges,
                                              ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.cache = TokenCache(lambda chunks: [e.ids for e in self.tokenizer.encode_batch_fast(chunks)], split_chunks,
                                CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text."""
        parts, values = [], texts.fill_null("").to_pylist()
        for start, end in slices(values, SLICE_CHARS):
            ids, counts = self.cache.encode(values[start:end])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            missing = texts.slice(start, end - start).is_null()
            parts.append(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=missing))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


class Decoder:
    """Turns ids back into the bytes of their tokens; needs no tokenizer."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each id list. A character split between two ids comes back whole."""
        values: list[bytes | None] = []
        for start in range(0, len(ids), DECODED_AT_ONCE):
            rows = ids.slice(start, DECODED_AT_ONCE)
            flat = rows.flatten().to_numpy(zero_copy_only=False)
            counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            sizes = self.lengths[flat]
            data = self.bytes[ranges(self.starts[flat], sizes)].tobytes()
            cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
            values += [data[a:b] if known else None
                       for a, b, known in zip(cuts, cuts[1:], rows.is_valid().to_pylist())]
        return pa.array(values, pa.binary())

    def character_starts(self, ids: pa.Array) -> pa.Array:
        """For each id, the character of its text in which its first byte lies."""
        starts = []
        for row, data in zip(ids.to_pylist(), self.decode(ids).to_pylist()):
            if row is None:
                starts.append(None)
                continue
            # Bytes 10xxxxxx continue a character; all others begin one.
            begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            sizes = [int(self.lengths[i]) for i in row]
            first = list(accumulate(sizes, initial=0))[:-1]
            starts.append((np.cumsum(begins)[first] - 1).tolist() if row else [])
        return pa.array(starts, pa.list_(pa.int32()))


@cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a rank file."""
    return Encoder(path)


@cache
def decoder(path: str) -> Decoder:
    """The process's decoder for a rank file."""
    return Decoder(path)


def encode_column(text: Column, path: str) -> Column:
    """Token ids (array of int) of a text column."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(path).encode(texts)
    # So marked, it runs once for each text however many columns are derived from its ids.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that token ids stand for; any cut of a document's ids can be decoded."""
    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        return decoder(path).decode(values)
    return decode(ids)


def character_starts_column(ids: Column, path: str) -> Column:
    """For each token id, the position of its first character in the decoded text."""
    @F.arrow_udf("array<int>")
    def locate(values: pa.Array) -> pa.Array:
        return decoder(path).character_starts(values)
    return locate(ids)
