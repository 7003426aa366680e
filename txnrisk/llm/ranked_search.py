"""Exact ranked search for many items at once, which skips blocks of similar documents that can't reach the top.

1. A first pass counts each document's terms and keeps, as its vector, those that any item asks for. Corpus statistics
   are sums over these vectors.
2. Documents are searched in pieces, spread over all tasks. In a piece, each term's posting list is clustered by
   similarity: the signs of a few random projections of a document's vector name its cell, and the longer the list, the
   more signs count. Each block of a list stores the largest impact of every term in any of its documents.
3. An item visits the lists of its terms, the rarest first. What a block's summary adds up to is the most that one of its
   documents can score, so a block below the item's tenth best score so far is skipped, and only then. The item is done
   when no document outside the lists it has visited can get there.

Each task returns the best few documents per item, and these are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged
from txnrisk.llm.words import Words, text_chunks

#: Characters of items searched in one pass over the corpus, about; further items take another pass.
ITEM_CHARS = 128 << 10
#: Term counts of the documents in a piece, and documents of a block, about.
PIECE_TERMS = 2_000_000
BLOCK_DOCS = 64
SIGNS = 12

_LETTERS = np.full(256, ord(" "), np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _LETTERS[_first : _last + 1] = np.arange(_first, _last + 1) + _shift


def terms(texts: pa.Array) -> Words:
    """The terms of each text: runs of digits, letters and anything beyond ASCII, with A-Z in lower case."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]]
    return Words(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at - at[0]), pa.py_buffer(letters)]))


def counted_terms(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the vocabulary and number of occurrences of each known term of each text."""
    known = np.asarray(pc.fill_null(pc.index_in(words.distinct, vocabulary), -1), np.int64)
    codes = known[words.codes] if len(known) else np.empty(0, np.int64)
    rows = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    pairs, times = np.unique(rows[codes >= 0] * max(len(vocabulary), 1) + codes[codes >= 0], return_counts=True)
    return *np.divmod(pairs, max(len(vocabulary), 1)), times


def term_vectors(vocabulary: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: how many terms it has, and which of the vocabulary, how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                words = terms(chunk.column("text"))
                rows, codes, times = counted_terms(words, vocabulary)
                starts = pa.array(np.searchsorted(rows, np.arange(chunk.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (codes, times)]
                yield pa.record_batch([chunk.column("doc_id"), pa.array(np.diff(words.starts)), *lists], ["doc_id", "n", "codes", "times"])

    return count


class Items:
    """What some items ask for: their weight for each term of their vocabulary."""

    def __init__(self, rows: list[Row]):
        words = terms(pa.array([row.text for row in rows], pa.string()))
        self.ids = [row.item_id for row in rows]
        self.vocabulary = words.distinct.filter(pc.not_equal(words.distinct, "")) if len(words.distinct) else words.distinct
        items, codes, times = counted_terms(words, self.vocabulary)
        self.weights = np.zeros((len(self.vocabulary), len(rows)))
        self.weights[codes, items] = times

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(self.vocabulary))]
        self.weights *= np.array(rarity, dtype=float).reshape(-1, 1)


class Piece:
    """Some documents' vectors, and their posting lists in blocks of similar documents."""

    def __init__(self, starts: np.ndarray, codes: np.ndarray, impacts: np.ndarray, size: int):
        self.starts, self.codes, self.impacts, self.size = starts, codes, impacts, size
        docs = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        signs = np.random.default_rng(1).choice([-1.0, 1.0], (SIGNS, size))
        self.cells = np.zeros(len(starts) - 1, np.int64)
        for sign in signs:
            self.cells = 2 * self.cells + (np.add.reduceat(sign[codes] * impacts, starts[:-1]) > 0)
        order = np.lexsort((self.cells[docs], codes))
        self.docs, self.lists = docs[order], np.searchsorted(codes[order], np.arange(size + 1))
        self.most = np.zeros(size)
        np.maximum.at(self.most, codes, impacts)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors of some documents lie, one after the other, and where each starts among these places."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        first = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - first, sizes) + np.arange(sizes.sum()), first

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a term's list, the block of each, and each block's largest impact of every term."""
        docs = self.docs[self.lists[term] : self.lists[term + 1]]
        signs = min(SIGNS, max(0, math.ceil(math.log2(len(docs) / BLOCK_DOCS))))
        cells = self.cells[docs] >> (SIGNS - signs)
        block = np.concatenate(([0], np.cumsum(cells[1:] != cells[:-1])))
        at, first = self.entries(docs)
        summary = np.zeros((block[-1] + 1) * self.size)
        np.maximum.at(summary, np.repeat(block * self.size, np.diff([*first, len(at)])) + self.codes[at], self.impacts[at])
        return docs, block, summary.reshape(-1, self.size)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, first = self.entries(docs)
        return np.add.reduceat(weights[self.codes[at]] * self.impacts[at], first)


class Best:
    """The ``top`` documents of each item so far. Of equal scores, the smaller id comes first."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least[item]
        scores, ids = (np.concatenate(x) for x in zip(self.found[item], (scores[fit], ids[fit]), strict=True))
        order = np.lexsort((ids, -scores))[: self.top]
        self.found[item] = scores[order], ids[order]
        if len(order) == self.top:
            self.least[item] = scores[order[-1]]


def search(piece: Piece, ids: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Brings ``best`` up to date with the documents of a piece."""
    whole = weights.astype(np.int64)
    # Sums of doubles are exact up to 2**53; beyond, this keeps a bound from falling below what it bounds.
    slack = 1 - 1e-9
    gain = weights * piece.most[:, None]
    open_gain = gain.sum(axis=0)
    seen = np.zeros((weights.shape[1], len(ids)), bool)
    for term in np.argsort(-weights.max(axis=1), kind="stable"):
        asking = np.flatnonzero(gain[term])
        active = asking[open_gain[asking] >= best.least[asking] * slack]
        open_gain[asking] -= gain[term, asking]
        if not len(active):
            continue
        docs, block, summary = piece.blocks(term)
        for item, bounds in zip(active, (summary @ weights[:, active]).T, strict=True):
            for chosen in (bounds == bounds.max(), bounds > 0):
                near = docs[(chosen & (bounds >= best.least[item] * slack))[block]]
                near = near[~seen[item, near]]
                if len(near):
                    seen[item, near] = True
                    best.add(item, piece.scores(near, whole[:, item]), ids[near])


def searched(items: Items, documents: int, length: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``top`` documents of each item among those of a task."""
    ids, weights = items.ids, items.weights

    def search_piece(rows: pa.Table, best: Best) -> None:
        rows = rows.combine_chunks()
        codes, times = (np.asarray(rows[name].combine_chunks().flatten(), np.int64) for name in ("codes", "times"))
        sizes = np.asarray(pc.list_value_length(rows["codes"]), np.int64)
        norm = 25 + 75 * np.asarray(rows["n"]) * documents // length
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, sizes))
        piece = Piece(np.concatenate(([0], np.cumsum(sizes))), codes, impacts, len(weights))
        search(piece, np.asarray(rows["doc_id"]), weights, best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, size = Best(len(ids), top), [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("codes").flatten())
            if size > PIECE_TERMS:
                search_piece(pa.Table.from_batches(waiting), best)
                waiting, size = [], 0
        if size:
            search_piece(pa.Table.from_batches(waiting), best)
        for item, (scores, found) in enumerate(best.found):
            if len(found):
                same = [[x] * len(found) for x in (item, ids[item])]
                yield pa.record_batch([*map(pa.array, same), found, scores], ["item", "item_id", "doc_id", "score"])

    return run


def ranked(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. A term counts by how rare it is and, with less and less effect, by how often a document has it for its
    length; an item's repeated terms count each time. Documents that share no term with an item, null and empty texts
    among them, aren't returned, so an item may have fewer than ``top``. Of equal scores the smaller id comes first.
    Repeated documents are ranked each; repeated items are one; items that share an id only are ranked apart. Items
    without terms, and empty tables, give no rows. Each ``ITEM_CHARS`` of items take one pass over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("text is not null").distinct()
    passes = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARS)
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item long, item_id {id_type}, doc_id long, score long, pass int")
    for k in range(passes):
        asked = Items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect())
        counted = docs.mapInArrow(term_vectors(asked.vocabulary), "doc_id long, n long, codes array<int>, times array<int>")
        counted = staged(spark, counted, "term-vectors")
        documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        asked.weigh(documents, dict(counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect()))
        matching = counted.where(F.size("codes") > 0)
        rows = matching.mapInArrow(searched(asked, documents, length, top), f"item long, item_id {id_type}, doc_id long, score long")
        found = found.unionByName(rows.withColumn("pass", F.lit(k)))
    for key in (["pass", "item", F.pmod(F.xxhash64("doc_id"), F.lit(32))], ["pass", "item"]):
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
