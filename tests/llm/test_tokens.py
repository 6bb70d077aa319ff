"""Token ids, packing and shards over small rows that the tests build, odd ones included."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import best_fit_packing, byte_bpe, harmonic_packing, sharding
from shoplens.llm.chunk_cache import TokenCache

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, size string, shard string, ids string"
TEXTS = [None, "", " ", "one", "It's  two\n\n three", "né 日本語 🙂 \x1c \x00 x", "a b " * 3000, "same", "same", "x" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "other", None, "x") for k, t in enumerate(TEXTS)] + [(None, "no id", None, None, None), (7, "same", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_byte_bpe_equals_tiktoken():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "aa", " ", "  ", "\n", "é", "日", "'s", "12", "?!", "\x1c", "\x85", "the", "\t", "\x00", "ß"]
    choose = random.Random(3)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 12))) for _ in range(3000)]
    ids, counts = byte_bpe.encoder(RANKS).cache.encode(texts)
    ends = np.cumsum(counts)
    for text, start, end in zip(texts, ends - counts, ends):
        assert ids[start:end].tolist() == reference.encode_ordinary(text)


def test_full_cache_starts_afresh():
    """With room for a few words only, ids stay the same."""
    small = TokenCache(byte_bpe.encoder(RANKS).cache.encode_chunks, byte_bpe.split_chunks, max_bytes=1000)
    for k in range(30):
        text = f"word{k} of text {k * k}"
        assert small.encode([text])[0].tolist() == byte_bpe.encoder(RANKS).cache.encode([text])[0].tolist()
        assert small.bytes < 2000


def test_byte_bpe_round_trip_and_positions(documents):
    ids = documents.select("doc_id", "text", byte_bpe.encode_column(F.col("text"), RANKS).alias("tokens"))
    rows = ids.select("text", "tokens", byte_bpe.decode_column(F.col("tokens"), RANKS).alias("data"),
                      byte_bpe.character_starts_column(F.col("tokens"), RANKS).alias("starts")).collect()
    for text, tokens, data, starts in rows:
        if text is None:
            assert tokens is None and data is None and starts is None
        else:
            assert bytes(data).decode() == text
            assert len(starts) == len(tokens) and starts == sorted(starts)


def expected_ids(text):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_harmonic_packing_keeps_every_token_once(documents):
    pieces = [r for r in harmonic_packing.pack_documents(documents.dropDuplicates(["doc_id"]), WORDS).collect()]
    for key, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == expected_ids(text)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= harmonic_packing.CAPACITY


def test_harmonic_classes_hold_a_fixed_count():
    pieces = [harmonic_packing.Piece(k, 0, 200, np.zeros(200, np.int32)) for k in range(25)]
    filled = list(harmonic_packing.fill_classes(iter(pieces)))
    assert [len(s) for s in filled[:2]] == [10, 10]
    assert sum(len(p.ids) for s in filled for p in s) == 5000
    assert all((n := sum(len(p.ids) for p in s)) & (n - 1) == 0 for s in filled[2:])


def test_best_fit_packing_keeps_every_token_once(documents):
    rows = best_fit_packing.pack_matrices(documents.dropDuplicates(["doc_id"]), WORDS).collect()
    found = {}
    for row in rows:
        input_ids, position_ids = (np.frombuffer(matrix, "<i4").tolist() for matrix in (row.input_ids, row.position_ids))
        assert len(input_ids) == len(position_ids) == best_fit_packing.CAPACITY
        for key, first, start, end in zip(row.document_ids, row.document_starts, row.cumulative_lengths, row.cumulative_lengths[1:]):
            assert position_ids[start:end] == list(range(end - start))
            found.setdefault(key, []).append((first, input_ids[start:end]))
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in found.items()} == {
        k: expected_ids(t) for k, t in [*enumerate(TEXTS), (None, "no id")]}


def test_written_matrices_read_back_equal(spark, documents, tmp_path):
    packed = best_fit_packing.pack_matrices(documents, WORDS).cache()
    best_fit_packing.write_matrices(packed, str(tmp_path / "packed"))
    written = {r.sequence_id: r for r in spark.read.parquet(str(tmp_path / "packed")).collect()}
    rows = packed.collect()
    assert len(written) == len(rows) > 0
    for row in rows:
        assert written[row.sequence_id] == row


def test_best_fit_takes_the_least_room():
    lengths = [6, 5, 4, 3, 2]
    packed = best_fit_packing.best_fit([best_fit_packing.Segment(n, 0, np.zeros(n)) for n in lengths], 10)
    assert [[s.key for s in sequence] for sequence in packed] == [[6, 4], [5, 3, 2]]


def test_shards_are_even_and_gapless(spark, documents):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copied " * 20)
                                    .otherwise(F.repeat(F.lit("t "), (F.col("id") % 97).cast("int"))).alias("text"))
    placed = sharding.shard_documents(many, 7).toPandas()
    assert len(placed) == 3000
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    odd = sharding.shard_documents(documents, 24).toPandas()
    assert len(odd) == documents.count() and odd["shard"].between(0, 23).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_documents(none, 24).count() == 0
    assert harmonic_packing.pack_documents(none, WORDS).count() == 0
    assert best_fit_packing.pack_matrices(none, WORDS).count() == 0
    assert none.select(byte_bpe.encode_column(F.col("text"), RANKS)).count() == 0
