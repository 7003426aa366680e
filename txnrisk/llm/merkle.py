"""A hash tree over a dataset's documents that proves what each document was and shows which ones changed.

The leaves of each language ascend by ``doc_id``; every eight consecutive nodes become one, until one is left. The
languages' roots form a tree of the same kind. Work is split along aligned blocks of 4,096 leaves:

1. Each block is built in one task, which returns only the block's root.
2. The blocks' roots grow into the upper tree by ordinary grouping, a level at a time, however many there are.
3. Each block gets the siblings on its way to the root, and its leaves are proved and checked against them.

The tree is persistent: a changed leaf makes a new version of it that copies the leaf's ancestors and shares every
other node. A block copies the ancestors within it, and the version goes on along the block's way to the root.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.staging import staged
from txnrisk.sources.broadcast import bounded_broadcast

#: Children of a node, and levels of a block.
RUN = 8
BLOCK_LEVELS = 4

_WAY = "array<struct<left:string,right:string>>"
_NODE = "key string, index long, n long, digest string"
_DIGESTS = ("leaf", "subroot", "root", "proof_sha256", "folded_root")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document's fields, each with its length in bytes, so that no two documents write the same."""
    fields = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars", text)]
    written = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``index`` in ``group``, from 0, and the number ``n`` of rows there.

    Rows are dealt out by ranges, so that a group may span many tasks; only the tasks' row counts are summed up.
    """
    dealt = rows.withColumn("tie", F.monotonically_increasing_id())
    by = [group, *order, "tie"]
    ordered = dealt.repartitionByRange(*by).sortWithinPartitions(*by).drop("tie")
    ordered = staged(spark, ordered.withColumn("at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("at", 33).alias("task")
    parts = ordered.groupBy(group, task).agg(F.min("at").alias("first"), F.count("*").alias("here"))
    all_parts = Window.partitionBy(group)
    before = F.sum("here").over(all_parts.orderBy("task")) - F.col("here")
    parts = parts.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("here").over(all_parts).alias("n"))
    parts = bounded_broadcast(staged(spark, parts, "parts"), 100_000)
    placed = ordered.withColumn("task", task).join(parts, [group, "task"])
    return placed.withColumn("index", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes over ``leaves``, from the leaves up."""
    found = [leaves]
    for _ in range(height):
        below = found[-1]
        found.append([digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return found


def height(n: int) -> int:
    """Levels over ``n`` nodes until one is left."""
    up = 0
    while RUN**up < n:
        up += 1
    return up


def _block(leaves: pa.Table, block_levels: int) -> tuple[pa.Table, list[list[str]]]:
    """The leaves of a block in their order, and the block's nodes."""
    leaves = leaves.sort_by("index")
    digests = [leaf.hex() for leaf in leaves["leaf"].to_pylist()]
    return leaves, levels(digests, min(block_levels, height(leaves["n"][0].as_py())))


def _block_root(leaves: pa.Table, block_levels: int) -> pa.Table:
    ordered, nodes = _block(leaves, block_levels)
    blocks = -(-ordered["n"][0].as_py() // RUN**block_levels)
    return pa.table({"key": ordered["key"][:1], "index": ordered["block"][:1], "n": [blocks], "digest": nodes[-1]})


def grown(spark: SparkSession, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level over ``nodes`` (``key``, ``index``, ``n``, ``digest``); each key's root and its level."""
    runs, roots = [], []
    top = height(nodes.agg(F.max("n")).first()[0] or 0)
    for level in range(top + 1):
        roots.append(nodes.where("n = 1").select("key", "index", "digest", F.lit(level).alias("level")))
        if level == top:
            break
        run = F.sort_array(F.collect_list(F.struct("index", "digest"))).alias("run")
        parents = nodes.where("n > 1").groupBy("key", F.expr(f"index div {RUN}").alias("parent"), "n").agg(run)
        runs.append(staged(spark, parents, "runs"))
        nodes = runs[-1].select(
            "key",
            F.col("parent").alias("index"),
            F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"),
            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
        )
    return runs, staged(spark, reduce(DataFrame.unionByName, roots), "roots")


def ways(spark: SparkSession, runs: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``key``, ``index`` and ``way`` of each node under ``runs``: its siblings at each level, up to the whole tree's root.

    ``roots`` has each key's root with its ``level`` and its own ``way``. Its other columns go to all nodes of the key.
    """
    more = [c for c in roots.columns if c not in ("key", "index", "level", "way")]
    found = roots.where(F.col("level") == len(runs)).select("key", "index", "way", *more)
    for level in reversed(range(len(runs))):
        children = (
            runs[level]
            .join(found.withColumnRenamed("index", "parent"), ["key", "parent"])
            .select("key", "way", *more, "run", F.posexplode("run").alias("place", "node"))
        )
        beside = F.struct(
            F.expr("array_join(slice(run.digest, 1, place), '')").alias("left"),
            F.expr(f"array_join(slice(run.digest, place + 2, {RUN}), '')").alias("right"),
        )
        children = children.select("key", F.col("node.index").alias("index"), F.concat(F.array(beside), "way").alias("way"), *more)
        own = roots.where(F.col("level") == level).select("key", "index", "way", *more)
        found = staged(spark, children.unionByName(own), "ways")
    return found


def changed(nodes: list[list[str]], place: int, leaf: str) -> list[str]:
    """A new version of a block in which one leaf is another: the copied nodes, from the leaf up. All others are shared."""
    copied = [leaf]
    for below in nodes[:-1]:
        start = place - place % RUN
        run = below[start : start + RUN]
        run[place - start] = copied[-1]
        copied.append(digest("".join(run)))
        place //= RUN
    return copied


def _siblings(nodes: list[list[str]], above: str) -> list[str]:
    """For each leaf of a block, its siblings at all levels, one after the other, and then ``above``."""
    found = [above]
    for level in reversed(nodes[:-1]):
        runs = [level[i : i + RUN] for i in range(0, len(level), RUN)]
        found = ["".join(run[:i] + run[i + 1 :]) + found[at] for at, run in enumerate(runs) for i in range(len(run))]
    return found


def _proved(leaves: pa.Table, way: pa.Table, block_levels: int) -> pa.Table:
    """Each leaf of a block with its proof, and with the version of the tree that its document as received gives."""
    ordered, nodes = _block(leaves, block_levels)
    upper, subroot, root = (way[name][0].as_py() for name in ("way", "subroot", "root"))
    proofs = _siblings(nodes, "".join(step["left"] + step["right"] for step in upper))
    folded = []
    for place, (leaf, received) in enumerate(zip(nodes[0], ordered["received"].to_pylist(), strict=True)):
        node = changed(nodes, place, received.hex() if received else leaf)[-1]
        for step in upper:
            node = digest(step["left"] + node + step["right"])
        folded.append(node)
    return pa.table(
        {
            "doc_id": ordered["doc_id"],
            "leaf": nodes[0],
            "subroot": [subroot] * len(folded),
            "root": [root] * len(folded),
            "proof_sha256": [digest(proof) for proof in proofs],
            "folded_root": folded,
            "verified": [node == root for node in folded],
        }
    )


def audited(spark: SparkSession, docs: DataFrame, received: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The hash tree over ``docs``, and whether each document, with its text as ``received``, still fits it.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and the column named by ``received``; others
    are ignored. One row per document: its ``leaf``, the root of its language (``subroot``) and of all (``root``), a
    digest of its siblings on the way there, the root that the received text leads to, and whether that is the
    tree's. Nulls have a mark of their own, also as a language, which comes first. A null id comes before all others.
    Rows that repeat an id are leaves of their own, ordered by digest. An empty table gives no rows.
    """
    changed_leaf = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(received))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("key"),
        "doc_id",
        F.unhex(leaf_digest()).alias("leaf"),
        F.unhex(changed_leaf).alias("received"),
    )
    leaves = numbered(spark, staged(spark, leaves, "leaves"), "key", ["doc_id", "leaf"])
    leaves = leaves.withColumn("block", F.expr(f"index div {RUN**block_levels}"))
    nodes = staged(spark, leaves.groupBy("key", "block").applyInArrow(lambda own: _block_root(own, block_levels), _NODE), "blocks")
    runs, subroots = grown(spark, nodes)
    languages = numbered(spark, subroots.select(F.lit("").alias("key"), F.col("key").alias("language"), "digest"), "key", ["language"])
    language_runs, top = grown(spark, languages.select("key", "index", "n", "digest"))
    top = top.select("key", "index", "level", F.array().cast(_WAY).alias("way"), F.col("digest").alias("root"))
    upper = ways(spark, language_runs, top).join(languages.select("index", "language"), "index")
    upper = upper.select(F.col("language").alias("key"), "way", "root")
    roots = subroots.join(upper, "key").withColumnRenamed("digest", "subroot")
    digests = [T.StructField(name, T.StringType()) for name in _DIGESTS]
    schema = T.StructType([docs.schema["doc_id"], *digests, T.StructField("verified", T.BooleanType())])
    by_block = ways(spark, runs, roots).groupBy("key", "index")
    return leaves.groupBy("key", "block").cogroup(by_block).applyInArrow(lambda own, way: _proved(own, way, block_levels), schema)
