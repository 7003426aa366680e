"""Near-duplicate embeddings by random-hyperplane hashing, confirmed by exact cosines.

1. Equal vectors with one label form a class, and one of each class goes on.
2. In each of several tables, the sides of random hyperplanes on which a vector lies give its cell. Classes that meet in
   a cell and lie on the same side of nearly all hyperplanes of all tables are candidates.
3. Linked candidates form clusters. Each class's vector is fetched once, and all of a cluster's are compared exactly.
4. Connected components of the confirmed links name the groups.

The number of hyperplanes grows with the logarithm of the table, so that cells stay small, and the number of tables
follows from it, so that the share of missed pairs stays the same. Cells and clusters too large for one task are cut
into blocks, and every pair of blocks is compared. A comparison returns counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.graph import connected_components
from txnrisk.llm.near_dedup import whole_groups
from txnrisk.llm.staging import staged

#: Share of pairs, just as similar as asked, that meet in no cell.
MISSED = 0.001
#: Unrelated vectors that may share a cell, and most rows of a block.
CELL_ROWS = 16
BLOCK_ROWS = 2000


def layout(rows: int, least_cosine: float) -> tuple[int, int, int]:
    """Hyperplanes of a table, tables, and the most hyperplanes that may lie between two candidates."""
    agree = 1 - math.acos(least_cosine) / math.pi
    bits = min(max(8, math.ceil(math.log2(max(rows, 1) / CELL_ROWS))), 60)
    tables = math.ceil(math.log(MISSED) / math.log1p(-(agree**bits)))
    planes, missed, apart = bits * tables, 1.0, -1
    while missed > MISSED / 10 and apart < planes:
        apart += 1
        missed -= math.comb(planes, apart) * (1 - agree) ** apart * agree ** (planes - apart)
    return bits, tables, apart


def vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and vectors of each length, in double precision and scaled so that no square overflows.

    Vectors that are null, empty or zero, or hold a null or something that isn't a finite number, are left out.
    """
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)
    values = np.asarray(pc.fill_null(column.flatten().cast(pa.float64()), np.nan))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        most = np.abs(found).max(axis=1)
        fit = np.isfinite(most) & (most > 0)
        yield rows[fit], np.ldexp(found[fit], -np.frexp(most[fit])[1][:, None])


def cells(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's cell in each table; null for vectors that can't be compared."""
    planes: dict[int, np.ndarray] = {}
    places = np.int64(1) << np.arange(bits, dtype=np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, known = np.zeros((batch.num_rows, tables), np.int64), np.zeros(batch.num_rows, bool)
            for rows, own in vectors(batch.column("embedding")):
                size = own.shape[1]
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                found[rows] = ((own @ planes[size]) > 0).reshape(len(rows), tables, bits) @ places
                known[rows] = True
            starts = pa.array(np.arange(0, found.size + 1, tables), pa.int32())
            lists = pa.ListArray.from_arrays(starts, found.ravel())
            kept = [batch.column(name) for name in ("vec_id", "label", "name_a", "name_b")]
            lists = pc.if_else(pa.array(known), lists, pa.scalar(None, lists.type))
            yield pa.record_batch([*kept, lists], ["vec_id", "label", "name_a", "name_b", "cells"])

    return find


class Groups:
    """Rows that are joined step by step; ``root`` is the first row of each one's group."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above


def candidates(apart: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect the classes of each cell that ``apart`` hyperplanes separate at most."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, ids = np.asarray(rows["group"]), np.asarray(rows["id"])
        codes = np.asarray(rows["cells"].combine_chunks().flatten()).reshape(len(ids), -1)
        found, left, step = Groups(len(ids)), np.arange(len(ids)), 1
        while len(left):
            left = left[left + step < len(ids)]
            left = left[group[left] == group[left + step]]
            open_pairs = left[found.root[left] != found.root[left + step]]
            between = np.bitwise_count(codes[open_pairs] ^ codes[open_pairs + step]).sum(axis=1)
            near = open_pairs[between <= apart]
            found.join(near, near + step)
            step += 1
        linked = np.flatnonzero(found.root != np.arange(len(ids)))
        return pa.record_batch({"a": ids[linked], "b": ids[found.root[linked]]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for group in whole_groups(batches):
            waiting.append(group)
            size += group.num_rows
            if size > 10 * BLOCK_ROWS:
                yield compare(pa.concat_tables(waiting))
                waiting, size = [], 0
        if waiting:
            yield compare(pa.concat_tables(waiting))

    return link


def confirmed(least_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each class of each group, the vectors linked with it there and a class that it is connected to."""

    def compare(group: pa.Table) -> pa.RecordBatch:
        ids, copies = np.asarray(group["id"]), np.asarray(group["copies"])
        labels, blocks = np.asarray(group["label_hash"]), np.asarray(group["block"])
        links, found = np.zeros(len(ids), np.int64), Groups(len(ids))
        for rows, own in vectors(group["embedding"].combine_chunks()):
            sizes = np.sqrt((own * own).sum(axis=1))
            near = own @ own.T
            near = near / sizes[:, None] / sizes >= least_cosine
            near &= labels[rows][:, None] == labels[rows]
            if group["within"][0].as_py():
                np.fill_diagonal(near, False)
            else:
                near &= blocks[rows][:, None] != blocks[rows]
            links[rows] = near @ copies[rows]
            while True:
                least = np.where(near, found.root[rows], len(ids)).min(axis=1)
                joined = np.flatnonzero(least < found.root[rows])
                if not len(joined):
                    break
                found.join(rows[joined], least[joined])
        return pa.record_batch({"id": ids, "links": links, "linked": ids[found.root]})

    return lambda batches: map(compare, whole_groups(batches))


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` has several, in each ``group`` where they are compared: each block, and each pair of blocks.

    ``block`` is a row's own block, and ``within`` marks the group of a single block.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(key, F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    cut = rows.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    cut = cut.withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64(key, F.least("block", "mate"), F.greatest("block", "mate"))
    return cut.withColumn("group", group).withColumn("within", F.col("block") == F.col("mate")).drop("mate", "blocks")


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def linked_vectors(spark: SparkSession, rows: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """One row per vector: how many others it is linked with, the smallest ``vec_id`` it is connected to, and if it stays.

    ``rows`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are ignored. Vectors are
    linked if their labels are equal and their cosine is ``least_cosine`` or more. A null label links with nothing, nor
    does a vector that is null, empty or zero or holds a null or a value that isn't finite; vectors of unlike lengths are
    not compared. Rows that repeat an id are vectors of their own. A null id gives way to any other. About ``MISSED`` of
    the links right at the threshold may be overlooked, fewer above it; none below it is reported.
    """
    bits, tables, apart = layout(rows.count(), least_cosine)
    read = rows.select(
        "vec_id",
        "label",
        "embedding",
        F.xxhash64("label", "embedding").alias("name_a"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("name_b"),
    )
    names = ["name_a", "name_b"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, name_a long, name_b long, cells array<long>"
    hashed = staged(spark, read.mapInArrow(cells(bits, tables), schema), "cells")
    fit = F.col("label").isNotNull() & F.col("cells").isNotNull()
    classes = hashed.where(fit).groupBy(*names).agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        F.xxhash64(F.first("label")).alias("label_hash"),
        F.first("cells").alias("cells"),
    )
    classes = staged(spark, classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    placed = classes.select("id", "label_hash", "cells", F.posexplode("cells").alias("table", "cell"))
    placed = placed.select("id", "cells", F.xxhash64("label_hash", "table", "cell").alias("place"))
    near = _by_group(in_blocks(placed, "place").select("group", "id", "cells")).mapInArrow(candidates(apart), "a long, b long")
    clusters = connected_components(spark, near).join(classes.drop("cells"), "id")
    fetched = read.drop("label").join(clusters, names).where(F.col("vec_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["id"])
    compared = in_blocks(fetched.select("id", "component", "label_hash", "copies", "embedding"), "component")
    links = staged(
        spark,
        _by_group(compared.drop("component")).mapInArrow(confirmed(least_cosine), "id long, links long, linked long"),
        "vector-links",
    )
    components = connected_components(spark, links.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    grouped = components.join(classes.select("id", "first_id"), "id")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    settled = (
        classes.select("id", *names, "copies", "first_id")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.join(least, "component").select("id", "component_id"), "id", "left")
        .select(
            *names,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    judged = hashed.where(fit).join(settled, names).select("vec_id", "n_links", "component_id")
    alone = hashed.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return judged.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
