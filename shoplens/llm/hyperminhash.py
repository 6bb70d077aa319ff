"""Near-duplicate documents by banded HyperMinHash registers, confirmed on full sets.

Two documents link when their sets of four-word shingles overlap by 80 % or more of
their union; components of links are near-duplicate groups.

1. Each document has 160 buckets. A bucket orders the shingles in its own way and
   keeps its smallest hash as 16 bits: the count of leading zeros and the ten bits
   that follow. Two sets agree in a bucket as often as their Jaccard similarity says.
2. Four registers make one band of 64 bits. Sets that agree in a whole band are in
   one group, named after its smallest document. A linking pair has no common band
   in one of a billion cases.
3. Within a group the share of equal registers, less those that agree by chance,
   estimates the similarity. Sets without a possible partner are left out here.
4. The other documents' texts are read again and their full sets compared.

Equal sets are one from the start. A group above ``GROUP_SETS`` is dealt to several
tasks, each with the document that names it: near copies of one text find together
through that document, however many they are. Only if a large group is not one
component then, its parts are also compared with each other, without the pairs that
are connected already.

Defined results: documents without words, or without text, link with nothing; texts
count whole; of rows with one id the one with the fewest shingles counts; rows without
an id are left out; an empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_path

from .chunk_cache import slices
from .components import components
from .jaccard_join import by_group, whole_groups
from .shingles import mix, shingle_sets

SHINGLE_WORDS = 4
#: Sets link when 100 times their overlap is at least this many times their union.
PERCENT = 80
BANDS = 40
REGISTERS = 4 * BANDS
MANTISSA_BITS = 10
#: Below this estimate a pair isn't compared; of linking pairs, fewer than one in ten billion are.
LEAST_ESTIMATE = 0.55
#: Documents compared in one task.
GROUP_SETS = 2048
#: Characters whose shingles are found at once; so few that the arrays stay in a processor's cache.
SLICE_CHARS = 60_000

_ORDERS = np.random.default_rng(13).integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
KEY = ["n", "key_1", "key_2"]


def compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one of 64-bit numbers, in 16 bits."""
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(float))
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    return (np.clip(64 - exponent, 0, 63) << MANTISSA_BITS | mantissa).astype(np.uint16)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, none of which is empty, as rows."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.column_stack([compressed(np.minimum.reduceat(every * order, starts)) for order in _ORDERS])


def estimated_similarity(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for different hashes with equal registers."""
    # A register is 0.72 / 2 ** MANTISSA_BITS of its hash wide on average, and both smallest hashes must fall into it.
    chance = 0.72 / (1 << MANTISSA_BITS) * size * sizes / (size + sizes) ** 2
    return (equal - chance) / (1 - chance)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets from batches of (id, text)."""
    for batch in batches:
        texts = batch.column(1).fill_null("").to_pylist()
        for start, end in slices(texts, SLICE_CHARS):
            yield batch.column(0).slice(start, end - start), shingle_sets(texts[start:end], SHINGLE_WORDS)


def set_keys(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Size and 128 bits that tell sets apart."""
    mixed = [mix(s) for s in sets]
    return {"n": np.fromiter(map(len, sets), np.int64, len(sets)),
            "key_1": np.array([m.sum(dtype=np.uint64) for m in mixed], np.uint64).view(np.int64),
            "key_2": np.array([mix(m).sum(dtype=np.uint64) for m in mixed], np.uint64).view(np.int64)}


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and bands of each document's set; no bands for empty sets."""
    for ids, sets in text_slices(batches):
        filled = [k for k, s in enumerate(sets) if len(s)]
        counts = np.zeros(len(sets), np.int64)
        counts[filled] = BANDS
        bands = registers([sets[k] for k in filled]).view(np.int64).ravel() if filled else np.empty(0, np.int64)
        yield pa.RecordBatch.from_pydict({"doc_id": ids} | set_keys(sets) | {
            "bands": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(bands))})


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in text_slices(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": ids} | set_keys(sets) | {
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def banded_groups(sketches: DataFrame) -> DataFrame:
    """(group, doc_id): documents with an equal band, in the group of the smallest of them."""
    spark = sketches.sparkSession
    bands = sketches.select("doc_id", F.posexplode("bands").alias("place", "band"))
    path = work_path(spark, "shared_bands")  # read back, the join deals both sides anew and can split a frequent band
    (bands.groupBy("place", "band").agg(F.min("doc_id").alias("group"), F.max("doc_id").alias("last"))
     .where("group <> last").drop("last").write.parquet(path))
    return bands.join(spark.read.parquet(path), ["place", "band"]).select("group", "doc_id").distinct()


def possible_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each group whose registers allow a link to one with another label."""
    for group in whole_groups(batches):
        sizes, labels = np.array(group["n"]), np.array(group["label"])
        own = np.array(group["bands"], np.int64).view(np.uint16)
        found = np.zeros(len(sizes), bool)
        for k in range(len(sizes) - 1):
            fits = 100 * np.minimum(sizes[k], sizes[k + 1:]) >= PERCENT * np.maximum(sizes[k], sizes[k + 1:])
            others = k + 1 + np.flatnonzero(fits & (labels[k + 1:] != labels[k]))
            equal = (own[others] == own[k]).mean(axis=1)
            others = others[estimated_similarity(equal, sizes[k], sizes[others]) >= LEAST_ESTIMATE]
            found[others] = True
            found[k] |= len(others) > 0
        kept = np.flatnonzero(found).tolist()
        if kept:
            yield pa.RecordBatch.from_pydict({name: [group[name][k] for k in kept] for name in ("group", "part", "doc_id", "label")})


def connecting_links(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Linked pairs that connect all sets which links and equal labels connect."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts, links, labels = np.cumsum(sizes) - sizes, [], labels.copy()
    for k in range(len(sets)):
        if (labels == labels[k]).all():
            continue
        own = np.zeros(len(distinct), np.int64)
        own[number[starts[k]:starts[k] + sizes[k]]] = 1
        overlap = np.add.reduceat(own[number], starts)
        near = 100 * overlap >= PERCENT * (sizes[k] + sizes - overlap)
        for other in np.flatnonzero(near & (labels != labels[k])).tolist():
            if labels[other] != labels[k]:
                links.append((k, other))
                labels[labels == labels[other]] = labels[k]
    return links


def confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches):
        ids = group["doc_id"]
        if links := connecting_links([np.frombuffer(s, np.uint64) for s in group["shingles"]], np.array(group["label"])):
            yield pa.RecordBatch.from_pydict({"node": [ids[a] for a, _ in links], "other": [ids[b] for _, b in links]})


def links_within(members: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (node, other) between members of each (group, part) that differ in ``label``."""
    possible = (by_group(members.join(sketches.select("doc_id", "n", "bands"), "doc_id"))
                .mapInArrow(possible_partners, "group long, part long, doc_id long, label long").checkpoint())
    wanted = possible.select("doc_id").distinct().join(sketches.select("doc_id", *KEY), "doc_id")
    opened = (documents.join(wanted.select("doc_id"), "doc_id", "left_semi")
              .mapInArrow(full_sets, "doc_id long, n long, key_1 long, key_2 long, shingles binary")
              .join(wanted, ["doc_id", *KEY], "left_semi").select("doc_id", "shingles"))
    return by_group(possible.join(opened, "doc_id")).mapInArrow(confirmed_links, "node long, other long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to."""
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "doc_id is not null")
    path = work_path(spark, "hyperminhash")
    documents.mapInArrow(sketch, "doc_id long, n long, key_1 long, key_2 long, bands array<long>").write.parquet(path)
    every = spark.read.parquet(path)
    sets = every.groupBy("doc_id").agg(F.min(F.struct(*KEY)).alias("set")).select("doc_id", "set.*")
    firsts = sets.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))
    sketches_path, groups_path = work_path(spark, "distinct_sketches"), work_path(spark, "banded_groups")
    (every.join(firsts.where("n > 0"), ["doc_id", *KEY], "left_semi").dropDuplicates(["doc_id"]).write.parquet(sketches_path))
    sketches = spark.read.parquet(sketches_path)
    banded_groups(sketches).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)

    parts = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    members = groups.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = members.withColumns({"label": F.col("doc_id"), "part": F.explode(
        F.when(F.col("doc_id") == F.col("group"), every_part).otherwise(F.array("part")))})
    links = links_within(dealt.select("group", "part", "doc_id", "label"), sketches, documents).checkpoint()
    found = components(links)

    large = (members.where("parts > 1").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("label", F.coalesce("component", "doc_id")))
    divided = large.groupBy("group").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    pairs = (large.join(divided.select("group"), "group", "left_semi").withColumn("other", F.explode(every_part)).where("other <> part")
             .withColumn("part", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
             .select("group", "part", "doc_id", "label"))
    if large.head(1):
        more = links_within(pairs, sketches, documents)
        found = components(links.union(more))

    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first_id"))
    return (sets.join(firsts.withColumnRenamed("doc_id", "first_id"), KEY).join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")))
