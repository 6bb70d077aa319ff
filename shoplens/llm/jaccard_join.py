"""Near-duplicate documents by an exact Jaccard join of word shingles over a token-group matrix.

Two documents link when their sets of five-word shingles overlap by 80 % or more
of their union; components of links are near-duplicate groups. No link is lost:

1. Shingles are ordered from rare to frequent: those that many documents share, by
   counts in buckets of hashes, come last. Two sets that link share one of their first
   ``n - ceil(0.8 n) + 1`` shingles in this order.
2. All sets that have such a shingle form a group, named after its smallest set;
   one set can be in several groups, and every linking pair is together in one.
   Passages that many documents share come late in the order and make no groups.
3. For each group the join keeps bit rows of its sets and, for runs of similar
   sets, the union of their bits. A set that has too many shingles outside a
   union cannot link to any set of that run, so only runs that qualify are
   opened, and only sets with a possible partner stay.
4. For these few sets the shingles are compared exactly, group by group.

Equal sets are one set from the start, so a text with thousands of copies costs
as much as one. Groups above ``GROUP_SETS`` are cut into blocks, and every pair of
blocks is compared apart, so memory stays bounded.

Defined results: documents without words, or without text, link with nothing;
texts count whole; repeated ids count as one document; rows without an id are
left out; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_path

from .chunk_cache import ranges, slices
from .components import components
from .shingles import mix, shingle_sets

SHINGLE_WORDS = 5
#: Sets link when 100 times their overlap is at least this many times their union.
PERCENT = 80
#: Sets compared in one task.
GROUP_SETS = 2048
#: Similar sets whose bits are united to one row of the token-group matrix.
RUN_SETS = 32
#: Characters whose shingles are found at once; so few that the arrays stay in a processor's cache.
SLICE_CHARS = 60_000
#: Ids are sent to every task up to this number (16 bytes each); beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000


def least_overlap(size: np.ndarray) -> np.ndarray:
    """How many shingles of a set any linking set must hold."""
    return -(-PERCENT * size // 100)


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of documents, whose text is the last column, with their shingle sets."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).fill_null("").to_pylist()
        for start, end in slices(texts, SLICE_CHARS):
            yield batch.slice(start, end - start), shingle_sets(texts[start:end], SHINGLE_WORDS)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows of each (group, part) together, from batches sorted by the two."""
    open_rows: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        open_rows = table if open_rows is None else pa.concat_tables([open_rows, table])
        group, part = (open_rows[c].to_numpy() for c in ("group", "part"))
        cuts = np.flatnonzero((group[1:] != group[:-1]) | (part[1:] != part[:-1])) + 1
        if len(cuts):
            yield from _cut(open_rows.slice(0, int(cuts[-1])), [0, *cuts.tolist()])
            open_rows = open_rows.slice(int(cuts[-1]))
    if open_rows is not None and len(open_rows):
        yield from _cut(open_rows, [0, len(open_rows)])


def _cut(rows: pa.Table, cuts: list[int]) -> Iterator[dict[str, list]]:
    columns = rows.to_pydict()
    for start, end in zip(cuts, cuts[1:]):
        yield {name: values[start:end] for name, values in columns.items()}


def by_group(rows: DataFrame) -> DataFrame:
    """Deal the groups to tasks, each task's rows in order of their groups."""
    return rows.repartition("group", "part").sortWithinPartitions("group", "part")


def shingle_counts(documents: DataFrame, bits: int) -> np.ndarray:
    """How many documents share the shingles of each of ``2 ** bits`` hash buckets; 0 unless many do.

    A task reports only buckets that stand out among its own documents, as rows that
    Spark adds up, so what reaches the driver doesn't grow with the number of tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for _, sets in read_sets(batches):
            np.add.at(counts, (np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64), 1)
        shared = np.flatnonzero(counts > 2 * counts.mean() + 2)
        yield pa.RecordBatch.from_pydict({"bucket": shared, "count": counts[shared]})

    found = (documents.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
             .toArrow())
    total = np.zeros(1 << bits, np.uint32)
    total[found["bucket"].to_numpy()] = np.minimum(found["count"].to_numpy(), 0xFFFFFFFF)
    return total


def bit_row(shingles: np.ndarray) -> np.ndarray:
    """The set's shingles as bits, at least two for each shingle; a power of two of them."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    row = np.zeros(bits, np.uint8)
    row[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(row, bitorder="little").view(np.uint64)


def first_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """As many of the rarest shingles as must include one of every linking set; all that tie with the last."""
    if not len(shingles):
        return shingles
    wanted = len(shingles) - int(least_overlap(len(shingles))) + 1
    rank = (np.minimum(counts, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)) | (shingles & np.uint64((1 << 40) - 1))
    return shingles[rank <= np.partition(rank, wanted - 1)[wanted - 1]]


def describe_sets(documents: DataFrame, counts: np.ndarray, bits: int) -> DataFrame:
    """For each document its set's key, size, bit row and first shingles from rare to frequent."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)  # 2 ** bits numbers, at most 64 MB

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch, sets in read_sets(batches):
            sizes = [len(s) for s in sets]
            every = np.concatenate(sets)
            mixed, frequencies = mix(every), frequency[(every >> np.uint64(64 - bits)).astype(np.int64)]
            ends = np.cumsum(sizes).tolist()
            pieces = [slice(end - size, end) for end, size in zip(ends, sizes)]
            firsts = [first_shingles(s, frequencies[piece]) for s, piece in zip(sets, pieces)]
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in firsts])])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(np.array([mixed[piece].sum(dtype=np.uint64) for piece in pieces], np.uint64).view(np.int64)),
                pa.array(sizes, pa.int64()),
                pa.array([bit_row(s).tobytes() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(firsts).view(np.int64)))],
                ["doc_id", "set_key", "n", "bits", "first"])
    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, set_key long, n long, bits binary, first array<long>")


def form_groups(described: DataFrame) -> DataFrame:
    """(group, set_key): all sets that have a first shingle in common are in the group of the smallest of them."""
    first = described.where("n > 0").select("set_key", F.explode("first").alias("shingle"))
    shared = (first.groupBy("shingle").agg(F.min("set_key").alias("group"), F.max("set_key").alias("last"))
              .where("group <> last").select("shingle", "group"))
    return first.join(shared, "shingle").select("group", "set_key").distinct()


def cut_large_groups(members: DataFrame) -> DataFrame:
    """Add ``part``: one for a group that fits a task, else one for every pair of its blocks."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    return (members.join(sizes, "group").withColumn("own", own)
            .withColumn("part", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.least(
                "own", x) * F.col("blocks") + F.greatest("own", x))))
            .drop("own", "blocks"))


def united(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(rows, axis=0)


def possible_partners(sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which sets may link to another one, judged by bit rows of one width. ``sizes`` are in order."""
    least, found = least_overlap(sizes), np.zeros(len(sizes), bool)
    for start in range(0, len(sizes), RUN_SETS):
        run = slice(start, start + RUN_SETS)
        # A bit outside the union is at least one shingle that no set of the run has.
        outside = np.bitwise_count(rows & ~united(rows[run])).sum(axis=1)
        for k in np.flatnonzero(sizes - outside >= least).tolist():
            only_k = np.bitwise_count(rows[k] & ~rows[run]).sum(axis=1)
            only_other = np.bitwise_count(rows[run] & ~rows[k]).sum(axis=1)
            overlap = np.minimum(sizes[k] - only_k, sizes[run] - only_other)
            links = 100 * overlap >= PERCENT * (sizes[k] + sizes[run] - overlap)
            if start <= k < start + RUN_SETS:
                links[k - start] = False
            found[k] |= links.any()
            found[run] |= links
    return found


def open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of each group that may link to another set of it."""
    for group in whole_groups(batches):
        order = sorted(range(len(group["n"])), key=group["n"].__getitem__)
        sizes = np.array(group["n"], np.int64)[order]
        rows = [np.frombuffer(group["bits"][k], np.uint64) for k in order]
        widths = [len(row) for row in rows]
        found = np.zeros(len(rows), bool)
        for width in set(widths):
            # Linking sets differ by a quarter in size at most, so their rows are equally wide or one is twice as wide.
            near = [k for k, w in enumerate(widths) if w in (width, 2 * width)]
            if len(near) > 1:
                folded = np.stack([rows[k] if widths[k] == width else united(rows[k].reshape(-1, width)) for k in near])
                found[near] |= possible_partners(sizes[near], folded)
        kept = [order[k] for k in np.flatnonzero(found).tolist()]
        if kept:
            yield pa.RecordBatch.from_pydict({name: [group[name][k] for k in kept] for name in ("group", "part", "set_key")})


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of linked sets that hold all linked ones together, found by comparing the sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    lengths = np.bincount(number)
    begins = np.cumsum(lengths) - lengths
    label, links, place = np.arange(len(sets)), [], 0
    for k, size in enumerate(sizes.tolist()):
        own = number[place:place + size]
        place += size
        own = own[lengths[own] > 1]
        overlap = np.bincount(owner[ranges(begins[own], lengths[own])], minlength=len(sets))
        near = 100 * overlap >= PERCENT * (size + sizes - overlap)
        for other in np.flatnonzero(near & (label != label[k])).tolist():
            if label[other] != label[k]:
                links.append((k, other))
                label[label == label[other]] = label[k]
    return links


def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each group."""
    for group in whole_groups(batches):
        sets = {key: np.frombuffer(data, np.uint64) for key, data in zip(group["doc_id"], group["shingles"])}
        keys = list(sets)
        if links := link_sets(list(sets.values())):
            yield pa.RecordBatch.from_pydict({"node": [keys[a] for a, _ in links], "other": [keys[b] for _, b in links]})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to."""
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "doc_id is not null")
    bits = min(max((documents.count() + 1).bit_length() + 2, 12), 24)
    path = work_path(spark, "shingle_sets")
    describe_sets(documents, shingle_counts(documents, bits), bits).write.parquet(path)
    described = spark.read.parquet(path)

    classes_path = work_path(spark, "distinct_sets")  # read back, joins deal both sides anew and can split a set with many copies
    described.groupBy("set_key", "n").agg(F.min("doc_id").alias("doc_id")).write.parquet(classes_path)
    classes = spark.read.parquet(classes_path)
    groups_path = work_path(spark, "shingle_groups")
    form_groups(described).write.parquet(groups_path)
    members = cut_large_groups(spark.read.parquet(groups_path))
    rows = described.select("doc_id", "set_key", "n", "bits").join(classes.select("doc_id"), "doc_id", "left_semi")
    possible = (by_group(members.join(rows, "set_key")).mapInArrow(open_groups, "group long, part long, set_key long")
                .join(classes.where("n > 0").select("set_key", "doc_id"), "set_key").checkpoint())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in read_sets(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["doc_id", "shingles"])

    wanted = possible.select("doc_id").distinct()
    few = wanted.count() <= BROADCAST_IDS
    opened = (documents.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")
              .mapInArrow(read, "doc_id long, shingles binary"))
    links = by_group(possible.join(opened, "doc_id")).mapInArrow(link_groups, "node long, other long")
    found = components(links).withColumnRenamed("node", "least_id")
    copies = classes.withColumnRenamed("doc_id", "least_id")
    return (described.groupBy("doc_id").agg(F.min(F.struct("n", "set_key")).alias("set")).select("doc_id", "set.*")
            .join(copies, ["set_key", "n"]).join(found, "least_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "least_id"))
                    .alias("component_id")))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the near duplicates of others, with all their columns.

    Every row counts for itself, whether its id is repeated or missing. Of each
    component one row with the smallest id stays; one without an id stays only if
    no row of the component has any.
    """
    row = "_row"
    while row in documents.columns:
        row = f"_{row}"
    # Written once, as row numbers can differ when rows are worked out again.
    path = work_path(documents.sparkSession, "numbered_documents")
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = documents.sparkSession.read.parquet(path)
    found = near_duplicates(numbered, row, text_column).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col(row).alias("row")))
    kept = (numbered.select(row, F.col(id_column)).join(found, row).groupBy("component_id").agg(first.alias("first"))
            .select(F.col("first.row").alias(row)))
    return numbered.join(kept, row, "left_semi").drop(row)
