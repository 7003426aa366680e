"""Near-duplicate documents by an LSH forest, confirmed on whole shingle sets.

1. Documents with the same set of word shingles form a class, and one of each class goes on.
2. Each class has a signature of minimum hashes. The forest holds it in several orders (trees), and classes that
   share at least ``DEPTH`` leading hashes of a tree form a region. In a region the classes are sorted by signature, so
   that neighbours have the longest common prefixes: a dense region is compared at a greater depth first, and only what
   its neighbours left apart is compared over the whole region.
3. Linked regions give clusters of possibly similar classes. Their whole shingle sets are compared in the cluster.

Regions and clusters too large for a task are cut into blocks, and every pair of blocks is compared. Each comparison
returns a spanning forest instead of its pairs, so output stays linear in the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.graph import connected_components
from txnrisk.llm.staging import dealt, staged
from txnrisk.llm.words import Words, mixed, text_chunks

SHINGLE_WORDS = 5
TREES = 16
DEPTH = 4
#: Most rows, and most shingles, of a block of a region or cluster.
BLOCK_ROWS = 4000
BLOCK_SHINGLES = 2_000_000

_SEEDS = mixed(np.arange(1, 2 * TREES * DEPTH + 1)).reshape(-1, 2) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and where each text starts.

    A-Z count as a-z. A text of fewer than five words is one shingle; one without words has none.
    """
    words = Words(pc.ascii_lower(texts))
    distinct = np.array(words.distinct.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(distinct, categorize=False)[words.codes] if len(distinct) else np.empty(0, np.uint64)
    counts = np.diff(words.starts)
    long = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        reach = max(len(hashes) - k, 0)
        long[:reach] = mixed(long[:reach] + hashes[k : k + reach] + np.uint64(k + 1))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - words.starts[row]
    whole = place <= counts[row] - SHINGLE_WORDS
    values, rows = long[whole], row[whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        parts = [int(counts[i]) for i in short]
        folded = np.zeros(len(short), dtype=np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            there = np.array([k < n for n in parts])
            at = np.minimum(words.starts[short] + k, len(hashes) - 1)
            folded = np.where(there, mixed(folded + hashes[at] + np.uint64(101 + k)), folded)
        values, rows = np.concatenate((values, folded)), np.concatenate((rows, short))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[first], rows[first]
    return values, np.searchsorted(rows, np.arange(len(counts) + 1))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size and a 128-bit name of its set, its minimum hashes and the keys of its regions."""
    for batch in batches:
        for chunk in text_chunks(batch):
            values, starts = shingle_sets(chunk.column("text"))
            sizes, n = np.diff(starts), chunk.num_rows
            full = np.flatnonzero(sizes)
            least = np.zeros((n, TREES * DEPTH), dtype=np.uint16)
            names = np.zeros((n, 2), dtype=np.uint64)
            if len(full):
                at = starts[:-1][full]
                names[full, 0] = np.add.reduceat(values, at)
                names[full, 1] = np.add.reduceat(mixed(values + np.uint64(7)), at)
                for k, (seed, factor) in enumerate(_SEEDS):
                    x = (values ^ seed) * factor
                    x ^= x >> np.uint64(32)
                    x *= seed
                    least[full, k] = mixed(np.minimum.reduceat(x, at)) >> np.uint64(48)
            trees = np.tile(np.arange(TREES, dtype=np.uint64), n) << np.uint64(32)
            keys = mixed(mixed(least.reshape(-1, DEPTH).view(np.uint64).ravel()) + trees).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk.column("doc_id"),
                    "name": chunk.column("name"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(names[:, 0].view(np.int64)),
                    "set_b": pa.array(names[:, 1].view(np.int64)),
                    "signature": pa.array([row.tobytes() for row in least], pa.binary()),
                    "regions": pa.ListArray.from_arrays(np.arange(0, n * TREES + 1, TREES, dtype=np.int32), keys),
                }
            )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "group") -> Iterator[pa.Table]:
    """The rows of each group, from batches in which the rows of a group follow each other."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if waiting and keys[start] != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = keys[start]
    if waiting:
        yield pa.Table.from_batches(waiting)


def least_agreement(percent: int) -> int:
    """How many hashes of two signatures must agree for their whole sets to be compared.

    Of pairs that share just ``percent`` of their union, this passes over a tenth of what the forest misses, at most.
    """
    share, hashes = percent / 100, TREES * DEPTH
    allowed = (1 - share**DEPTH) ** TREES / 10
    missed = 0.0
    for agreeing in range(hashes):
        missed += math.comb(hashes, agreeing) * share**agreeing * (1 - share) ** (hashes - agreeing)
        if missed > allowed:
            return agreeing
    return hashes


class SignatureRows:
    """Signatures that can be compared with one of them at a time."""

    def __init__(self, hashes: np.ndarray, least: int):
        self.hashes = self.left = hashes
        self.least = least

    def similar(self, row: int) -> np.ndarray:
        return (self.left == self.hashes[row]).sum(axis=1) >= self.least

    def narrow(self, keep: np.ndarray) -> None:
        self.left = self.left[keep]


class SetRows:
    """Whole sets that can be compared with one of them at a time."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, percent: int):
        distinct, self.codes = np.unique(values, return_inverse=True)
        self.starts, self.percent = starts, percent
        self.marks = np.zeros(len(distinct), dtype=np.int32)
        self.left, self.sizes = self.codes, np.diff(starts)

    def similar(self, row: int) -> np.ndarray:
        own = self.codes[self.starts[row] : self.starts[row + 1]]
        self.marks[own] = 1
        edges = np.cumsum(self.sizes) - self.sizes
        shared = np.add.reduceat(self.marks[self.left], edges) if len(edges) else np.empty(0, np.int64)
        self.marks[own] = 0
        return 100 * shared.astype(np.int64) >= self.percent * (self.sizes + len(own) - shared)

    def narrow(self, keep: np.ndarray) -> None:
        self.left, self.sizes = self.left[np.repeat(keep, self.sizes)], self.sizes[keep]


def spanning_links(rows: SignatureRows | SetRows, runs: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar rows that connect all that are connected, at most one for each row.

    Rows with the same number in ``runs`` are known to be connected and need no link. Each row that was reached is
    compared with those that weren't, so copies of one text cost one comparison each.
    """
    left, links = np.arange(len(runs)), []
    while len(left):
        queue = [left[0]]
        keep = runs[left] != runs[left[0]]
        queue += [x for x in left[~keep] if x != left[0]]
        rows.narrow(keep)
        left = left[keep]
        while queue and len(left):
            row = queue.pop()
            found = rows.similar(row)
            if found.any():
                links += [(row, x) for x in left[found]]
                reached = found | np.isin(runs[left], runs[left[found]])
                queue += list(left[reached])
                rows.narrow(~reached)
                left = left[~reached]
    return links


def _linked(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pa.array(ids[ends[:, 0]], pa.int64()), "b": pa.array(ids[ends[:, 1]], pa.int64())})


def region_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the classes of each region whose signatures agree."""
    least = least_agreement(percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, links = [], []
        for group in whole_groups(batches):
            own = np.asarray(group.column("id"))
            hashes = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(len(own), -1)
            order = np.arange(len(own))
            if len(own) > 2:
                tree = group.column("tree")[0].as_py()
                order = np.lexsort(np.roll(hashes, -tree * DEPTH, axis=1)[:, ::-1].T)
            near = (hashes[order[1:]] == hashes[order[:-1]]).sum(axis=1) >= least
            runs = np.empty(len(own), dtype=np.int64)
            runs[order] = np.concatenate(([0], np.cumsum(~near)))
            base = sum(map(len, ids))
            links += [(base + a, base + b) for a, b in zip(order[:-1][near], order[1:][near], strict=True)]
            if not near.all():
                links += [(base + a, base + b) for a, b in spanning_links(SignatureRows(hashes, least), runs)]
            ids.append(own)
            if base > 20_000:
                yield _linked(np.concatenate(ids), links)
                ids, links = [], []
        if ids:
            yield _linked(np.concatenate(ids), links)

    return link


def confirmed_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the texts of each cluster whose whole sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            values, starts = shingle_sets(group.column("text").combine_chunks())
            rows = SetRows(values, starts, percent)
            yield _linked(np.asarray(group.column("id")), spanning_links(rows, np.arange(group.num_rows)))

    return confirm


def in_blocks(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Rows of each ``key`` that has several, with a ``group`` in which they are compared, sorted by it.

    A key with many rows, or much weight, is cut into blocks by id; each pair of its blocks is a group.
    """
    sizes = (
        rows.groupBy(key)
        .agg(F.count("*").alias("n"), F.sum(weight).alias("w"))
        .where("n > 1")
        .select(key, F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("w") / BLOCK_SHINGLES, F.lit(1))).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64(key, F.least(own, x), F.greatest(own, x))
    )
    return rows.join(sizes, key).withColumn("group", F.explode(pairs)).drop("blocks")


def _name(docs: DataFrame) -> Column:
    """A hash of id and text, which tells rows apart that share an id only."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def _judged(spark: SparkSession, read: DataFrame, percent: int) -> DataFrame:
    """The rows of ``near_copies`` with their ``name``, from ``doc_id``, ``text`` and ``name``."""
    signed = staged(
        spark,
        read.mapInArrow(
            signatures,
            "doc_id long, name long, n_shingles long, set_a long, set_b long, signature binary, regions array<long>",
        ),
        "signatures",
    )
    names = ["n_shingles", "set_a", "set_b"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "name")).alias("first")
    classes = staged(
        spark,
        signed.where("n_shingles > 0")
        .groupBy(*names)
        .agg(first, F.first("signature").alias("signature"), F.first("regions").alias("regions"))
        .withColumn("id", F.col("first.name")),
        "classes",
    )
    trees = classes.select("id", F.posexplode("regions").alias("tree", "region"))
    regions = in_blocks(trees, "region", F.lit(0)).join(classes.select("id", "signature"), "id")
    loose = (
        regions.select("group", "tree", "id", "signature")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(region_links(percent), "a long, b long")
    )
    clusters = connected_components(spark, loose)
    sized = clusters.join(classes.select("id", "n_shingles"), "id")
    groups = in_blocks(sized, "component", F.col("n_shingles")).groupBy("id").agg(F.collect_list("group").alias("groups"))
    # Rows that repeat an id and its text share a name, and one of them stands for all.
    texts = read.select(F.col("name").alias("id"), "text").join(groups.hint("shuffle_hash"), "id").dropDuplicates(["id"])
    close = (
        texts.select("id", "text", F.explode("groups").alias("group"))
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(confirmed_links(percent), "a long, b long")
    )
    components = connected_components(spark, close)
    linked = components.join(classes.select("id", "first"), "id")
    stays = components.join(linked.groupBy("component").agg(F.min("first").alias("stays")), "component").select("id", "stays")
    joined = classes.join(stays, "id", "left").select(*names, F.coalesce("stays", "first").alias("stays"))
    settled = signed.where("n_shingles > 0").join(joined, names)
    empty = signed.where("n_shingles = 0")
    return settled.select(
        "doc_id", "n_shingles", F.col("stays.doc_id").alias("component_id"), (F.col("name") == F.col("stays.name")).alias("kept"), "name"
    ).unionByName(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "name"))


def near_copies(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: its number of shingles, its component and whether it stays.

    Two documents are linked if their sets of five-word shingles share ``percent`` of their union or more; a component
    is named for its smallest ``doc_id``, which stays. ``docs`` needs ``doc_id`` (integer) and ``text``. Documents
    without words, null texts included, are linked with nothing. Rows that repeat an id and its text are one document.
    Rows that share an id but not the text are judged apart. A null id gives way to any other id. ``percent`` should be
    80 or more: the forest is laid out for that.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _name(docs).alias("name"))
    return _judged(spark, read, percent).drop("name")


def without_near_copies(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay: one of each component, with all their columns.

    Documents are dealt out by name once; all later joins move names, and the texts of possible copies, only.
    """
    rows = dealt(spark, docs.select(_name(docs).alias("name"), F.struct("*").alias("row")), "name", "documents")
    read = rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "row.text", "name")
    dropped = staged(spark, _judged(spark, read, percent).where("not kept").select("name").distinct(), "near-copies")
    return rows.join(dropped.hint("shuffle_hash"), "name", "left_anti").select("row.*")
