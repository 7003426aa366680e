"""Removal of passages that repeat anywhere in a corpus, with a growing family of sorted suffix tables.

A passage repeats if a string of ``LENGTH`` bytes starts at two places. Every such string holds one anchor, the
smallest fingerprint among its ``HEAD``-byte substrings, at the same distance from its start wherever it stands.
So only suffixes with an anchor are indexed, about one of 85 bytes, together with the run of strings that share it.

Each batch of documents gets a table of its suffixes, sorted and bucketed by the fingerprint of their heads. It is
merge-scanned against the tables of earlier batches, the levels, which lie in the same order: no row moves. Levels
of like size are merged, so there are as many as the logarithm of the number of batches.

Runs that match as a whole are settled by that. Where only heads match, every string of the runs is compared.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged
from txnrisk.llm.words import mixed, text_chunks

LENGTH = 200
HEAD = 32
#: Bytes whose suffixes are computed at a time.
STRETCH = 1 << 20
#: Different runs with one head that a task compares; the strings of more are shuffled one by one.
CONTENTS = 20_000

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.frombuffer(b"".join(hashlib.sha512(bytes([i])).digest()[:16] for i in range(256)), np.uint64).reshape(-1, 2).T


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Fingerprints:
    """Fingerprints of all substrings of some bytes, from sums over their prefixes."""

    up, down = _powers(_BASE, 1 << 16), _powers(_UNBASE, 1 << 16)

    def __init__(self, data: np.ndarray, letters: np.ndarray):
        if len(data) >= len(self.up):
            Fingerprints.up, Fingerprints.down = (_powers(b, 2 * len(data)) for b in (_BASE, _UNBASE))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(letters[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def anchored_runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of each run of strings with the same anchor, and fingerprints of its head and of all of it.

    ``inside`` says which strings of ``LENGTH`` bytes lie in one document.
    """
    heads = Fingerprints(data, _LETTERS[0]).of(slice(0, len(data) - HEAD + 1), slice(HEAD, len(data) + 1))
    places = np.arange(len(heads), dtype=np.uint64)
    bits = np.uint64(STRETCH.bit_length())
    least = (heads >> bits << bits) | places
    size, window = 1, LENGTH - HEAD + 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    change = np.ones(len(anchors) + 1, dtype=bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    anchor = anchors[first]
    whole = Fingerprints(data, _LETTERS[1]).of(first, last + LENGTH)
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return first, last, heads[anchor], mixed(whole + mixed(shape))


def sampled_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of every document: its head, its content, and the starts of its strings."""
    for batch in batches:
        for chunk in text_chunks(batch, limit=STRETCH):
            data, offsets = _bytes_of(chunk.column("text"))
            names = np.asarray(chunk.column("name"))
            for low in range(0, len(data) - LENGTH + 1, STRETCH):
                part = data[low : low + STRETCH + LENGTH - 1]
                count = len(part) - LENGTH + 1
                edges = np.zeros(count + 1, dtype=np.int32)
                begins, ends = offsets[:-1] - low, offsets[1:] - LENGTH + 1 - low
                real = ends > begins
                np.add.at(edges, np.clip(begins[real], 0, count), 1)
                np.add.at(edges, np.clip(ends[real], 0, count), -1)
                first, last, head, content = anchored_runs(part, np.cumsum(edges[:-1]) > 0)
                doc = np.searchsorted(offsets, first + low, side="right") - 1
                yield pa.record_batch(
                    {
                        "head": pa.array(head.view(np.int64)),
                        "content": pa.array(content.view(np.int64)),
                        "name": pa.array(names[doc]),
                        "start": pa.array(first + low - offsets[doc]),
                        "strings": pa.array((last - first + 1).astype(np.int32)),
                    }
                )


SUFFIX = "head long, content long, name long, start long, strings int"


def _string_prints(slices: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every string of every slice: a 128-bit fingerprint in two parts, the slice, and the place in it."""
    data, offsets = _bytes_of(slices)
    counts = np.diff(offsets) - LENGTH + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[owner] + place
    one, two = (Fingerprints(data, x).of(begin, begin + LENGTH).view(np.int64) for x in _LETTERS)
    return one, two, owner, place


def repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that another slice with the same head holds too, from slices sorted by head."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        one, two, owner, place = _string_prints(rows.column("slice").combine_chunks())
        order = np.lexsort((two, one))
        same = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        again = np.zeros(len(one) + 2, dtype=bool)
        again[order[1:][same] + 1] = again[order[:-1][same] + 1] = True
        edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
        first = np.flatnonzero(again[1:-1] & (edge[:-1] | ~again[:-2]))
        last = np.flatnonzero(again[1:-1] & (edge[1:] | ~again[2:]))
        start = np.asarray(rows.column("start"))[owner[first]] + place[first]
        strings = (last - first + 1).astype(np.int32)
        return pa.record_batch({"name": np.asarray(rows.column("name"))[owner[first]], "start": start, "strings": strings})

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for chunk in text_chunks(batch, "slice", STRETCH):
            heads = np.asarray(chunk.column("head"))
            if size >= STRETCH and (new := np.flatnonzero(heads != held[-1].column("head")[-1].as_py())).size:
                yield compared(pa.Table.from_batches([*held, chunk.slice(0, new[0])]))
                held, size, chunk = [], 0, chunk.slice(new[0])
            held.append(chunk)
            size += chunk.column("slice").nbytes
    if held:
        yield compared(pa.Table.from_batches(held))


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of every string of the slices."""
    for batch in batches:
        for chunk in text_chunks(batch, "slice", STRETCH):
            one, two, owner, place = _string_prints(chunk.column("slice"))
            starts = np.asarray(chunk.column("start"))[owner] + place
            yield pa.record_batch({"a": one, "b": two, "name": np.asarray(chunk.column("name"))[owner], "start": starts})


class SuffixLevels:
    """Sorted suffix tables of the batches so far; each new batch is matched with all of them."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.levels: list[tuple[int, str]] = []  # batches in the level, table

    def _sorted(self, suffixes: DataFrame) -> str:
        table = f"suffixes_{uuid.uuid4().hex}"
        suffixes.repartition(self.buckets, "head").write.bucketBy(self.buckets, "head").sortBy("head").saveAsTable(table)
        return table

    def add(self, docs: DataFrame) -> DataFrame:
        """Suffixes, of this batch or earlier ones, whose head is repeated by a suffix of this batch."""
        self._merge()
        table = self._sorted(docs.mapInArrow(sampled_suffixes, SUFFIX))
        new = self.spark.table(table)
        repeated = new.groupBy("head").count().where("count > 1")
        found = new.join(repeated, "head", "left_semi")
        for _, level in self.levels:
            old = self.spark.table(level)
            found = found.unionByName(new.join(old, "head", "left_semi")).unionByName(old.join(new, "head", "left_semi"))
        self.levels.append((1, table))
        return staged(self.spark, found, "matches")

    def _merge(self) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (count, one), (_, other) = self.levels.pop(), self.levels.pop()
            merged = self._sorted(self.spark.table(one).unionByName(self.spark.table(other)))
            self.levels.append((2 * count, merged))
            self._drop(one, other)

    def _drop(self, *tables: str) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def close(self) -> None:
        self._drop(*(table for _, table in self.levels))
        self.levels = []


def covered(spark: SparkSession, docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Starts of repeated strings, as runs: ``name``, ``start`` and ``strings``. Rows that share a name are one document."""
    matches = matches.distinct()
    run = F.struct("head", "name", "start", "strings").alias("run")
    contents = staged(spark, matches.groupBy("head", "content").agg(F.count("*").alias("n"), F.min(run).alias("run")), "contents")
    whole = matches.join(contents.where("n > 1"), ["head", "content"], "left_semi").select("name", "start", "strings")
    several = contents.groupBy("head").agg(F.count("*").alias("contents")).where("contents > 1")
    runs = contents.join(several, "head").select("run.name", F.struct("run.*", "contents").alias("run"))
    text = F.col("text").cast("binary")
    cut = F.transform(
        "runs",
        lambda r: F.struct(*(r[x].alias(x) for x in ("head", "start", "strings", "contents")), F.substring(text, r["start"].cast("int") + 1, r["strings"] + LENGTH - 1).alias("slice")),
    )
    by_text = docs.join(runs.groupBy("name").agg(F.collect_list("run").alias("runs")), "name").dropDuplicates(["name"])
    slices = staged(spark, by_text.select("name", F.explode(cut).alias("run")).select("name", "run.*"), "slices")
    usual = (
        slices.where(F.col("contents") <= CONTENTS)
        .select("head", "name", "start", "slice")
        .repartition("head")
        .sortWithinPartitions("head")
        .mapInArrow(repeated_strings, "name long, start long, strings int")
    )
    strings = slices.where(F.col("contents") > CONTENTS).mapInArrow(single_strings, "a long, b long, name long, start long")
    again = strings.groupBy("a", "b").count().where("count > 1")
    frequent = strings.join(again, ["a", "b"], "left_semi").select("name", "start", F.lit(1).alias("strings"))
    return whole.unionByName(usual).unionByName(frequent)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for chunk in text_chunks(batch):
            kept, spans = [], []
            for text, runs in zip(chunk.column("text").cast(pa.binary()).to_pylist(), chunk.column("runs"), strict=True):
                merged: list[list[int]] = []
                pieces, done = [], 0
                if runs.is_valid and len(runs.values):
                    start, count = (np.asarray(runs.values.field(x)).astype(np.int64) for x in ("start", "strings"))
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + count + LENGTH - 1)[order])
                    gap = np.flatnonzero(start[1:] > end[:-1])
                    merged = np.stack((start[[0, *(gap + 1)]], end[[*gap, -1]]), axis=1).tolist()
                for a, b in merged:
                    pieces.append(text[done:a])
                    done = b
                kept.append(b"".join([*pieces, text[done:]]))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.record_batch(
                {"doc_id": chunk.column("doc_id"), "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, kind)}
            )


def without_repeats(spark: SparkSession, docs: DataFrame, batches: int = 3, buckets: int | None = None) -> DataFrame:
    """One row per document: the bytes that are ``kept`` of its text, and the spans of bytes ``removed``.

    Every byte in a string of 200 bytes that starts at another place too is removed, at both places. Matches stay
    within documents. ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. Rows that repeat an id and
    its text are one document. ``batches`` are indexed one after the other, each in ``buckets`` parts.
    """
    named = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("name", F.xxhash64("doc_id", "text"))
    levels = SuffixLevels(spark, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    long = named.where(F.octet_length("text") >= LENGTH).select("name", "text")
    matches = None
    for k in range(batches):
        found = levels.add(long.where(F.pmod("name", F.lit(batches)) == k))
        matches = found if matches is None else matches.unionByName(found)
    levels.close()
    runs = covered(spark, long, matches).groupBy("name").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        named.join(runs, "name", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_without_spans, f"doc_id {kind}, kept binary, removed array<struct<start: long, end: long>>")
    )
