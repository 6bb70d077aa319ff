"""The corpus operators bound to a folder of tables, with production settings.

Every function takes ``(spark, root)``, applies one operator to its whole table
and returns one row for each document, piece, sequence or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import best_fit_packing, bitslice_search, byte_bpe, conversation_trie, harmonic_packing, hyperminhash, jaccard_join, license_scan, quality_classifier, quality_rules, sharding, toxicity, whitening

SHARDS = 24
#: Scores from here on count as label 1.
DECISION_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A file of the public tokenizers folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot, size and checksum of every document; shards have near equal bytes."""
    placed = sharding.shard_documents(_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    ids = _table(spark, root, "documents").select("doc_id", byte_bpe.encode_column(text, path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode_column(F.col("ids"), path), 256).alias("decoded_sha256"))


def harmonic_packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return harmonic_packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"),
                                           with_ids=False)


def best_fit_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens as id matrices with segment bounds and positions."""
    return best_fit_packing.pack_matrices(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth embedding among all others."""
    return bitslice_search.top_matches(_table(spark, root, "embeddings"), F.col("id") % 50 == 0, k=5, scale=256)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 leading principal components of all distinct ones, with unit variance."""
    found = whitening.whiten(_table(spark, root, "embeddings"), components=16, scale=64)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of the prefix tree of all conversations, each beginning with up to eight turns of the one that leads its five."""
    head = F.crc32(F.col("conv_id").cast("string")) % 9
    return conversation_trie.prefix_trie(_table(spark, root, "conversations"), F.expr("conv_id - conv_id % 5"), head)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current policy."""
    ledger = quality_rules.build_ledger(_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"),
                         "failed_rules", F.lit(quality_rules.CURRENT_POLICY).alias("policy"))


def held_out(parts: int, part: int) -> Column:
    """Documents whose labels are kept for judging a classifier; it never learns from them."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a classifier trained on four fifths of the labelled ones."""
    documents, is_held_out = _table(spark, root, "documents"), held_out(5, 0)
    model = quality_classifier.train(documents, _table(spark, root, "labels"), ~is_held_out)
    score = quality_classifier.score_column(F.col("text"), model)
    return (documents.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document from a classifier trained on three quarters of the labelled ones."""
    documents, is_held_out = _table(spark, root, "documents"), held_out(4, 2)
    model = toxicity.train(documents, _table(spark, root, "labels"), ~is_held_out)
    score = toxicity.score_column(F.col("text"), model)
    return (documents.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document, and the family of the most certain one."""
    documents = _table(spark, root, "documents")
    found = documents.select("doc_id", license_scan.findings_column(F.col("text"), license_scan.train(documents))
                             .alias("findings"))
    best = F.array_max(F.transform("findings", lambda f: F.struct(f["probability"], f["family"])))
    return found.select("doc_id", best["family"].alias("license"), F.size("findings").alias("n_findings"), "findings")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def sketched_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, found by sketches; one document of each is kept."""
    found = hyperminhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("kept", F.expr("doc_id = component_id"))
