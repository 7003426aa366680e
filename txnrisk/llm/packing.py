"""Packing of tokenized documents into full training sequences of several lengths.

Documents longer than the largest context are cut into full sequences. What is left of each is routed to the
smallest context size that holds it. Each tier is packed from the largest down: a sequence starts with one document
of its tier, and its gap is filled with the largest documents of shorter tiers that fit; only a gap that none fits
takes a part of one. So every sequence is full. The last documents of a partition go to sequences whose lengths are
smaller and smaller powers of two. Sequences are dealt to step groups so that each group gets like numbers of every
length and like costs of attention.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.words import Words, text_chunks

CONTEXTS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
STEP_TOKENS = 64 * 2048
#: Distinct parts of words whose ids a worker remembers.
REMEMBERED = 400_000

#: Words of these characters are split as the tokenizer's own pattern splits them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Byte-level tokenizers write printable Latin-1 bytes as themselves and the others from U+0100 on.
_OTHER_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_OTHER_BYTES)}


class WordTokens:
    """Ids of whole texts, from the ids of their distinct words, for a tokenizer that drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        if not _PLAIN.fullmatch(word) or "<|" in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for part in _PARTS.findall(word.lower()):
            found = self.known.get(part)
            if found is None:
                letters = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
                found = self.known[part] = [token.id for token in self.tokenizer.model.tokenize(letters)]
            ids += found
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by the end of document, and where each text starts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = Words(texts)
        each = [self.word(word) for word in words.distinct.to_pylist()] + [[END_OF_DOCUMENT]]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        flat = np.fromiter((i for ids in each for i in ids), np.uint32, int(sizes.sum()))
        codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(each) - 1)
        long = sizes[codes]
        ends = np.cumsum(long)
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - long), long) + np.arange(long.sum())]
        starts = np.concatenate(([0], ends[words.starts[1:] + np.arange(len(words.starts) - 1)]))
        return ids, starts


Piece = tuple[int, int, int]  # document, start, length


def full_sequences(rest: list[Piece], contexts: tuple[int, ...], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of pieces that fill a context each, and the documents that wait for more to come.

    With ``last`` nothing waits: the end goes to sequences of ever smaller powers of two.
    """
    sequences: list[list[Piece]] = []
    waiting = []
    longest = contexts[-1]
    for doc, start, length in rest:
        while length >= longest:
            sequences.append([(doc, start, longest)])
            start, length = start + longest, length - longest
        if length:
            waiting.append((length, doc, start))
    waiting.sort()
    total = sum(item[0] for item in waiting)
    while waiting and (last or total >= longest):
        length, doc, start = waiting.pop()
        size = next(c for c in contexts if c >= length)
        while size > total:
            size = size // 2 if size <= contexts[0] else contexts[contexts.index(size) - 1]
        total -= size
        sequence, gap = [], size
        while True:
            taken = min(length, gap)
            sequence.append((doc, start, taken))
            gap -= taken
            if taken < length:
                insort(waiting, (length - taken, doc, start + taken))
            if not gap:
                break
            at = bisect_right(waiting, (gap, float("inf"), 0)) - 1
            length, doc, start = waiting.pop(at)
        sequences.append(sequence)
    return sequences, [(doc, start, length) for length, doc, start in waiting]


def step_groups(sequences: list[list[Piece]], step_tokens: int) -> np.ndarray:
    """A group for each sequence: they are dealt by length and cost, forth and back over the groups."""
    sizes = np.array([sum(p[2] for p in s) for s in sequences])
    costs = np.array([sum(p[2] ** 2 for p in s) for s in sequences])
    count = max(1, round(int(sizes.sum()) / step_tokens))
    turn = np.arange(len(sequences)) % (2 * count)
    groups = np.empty(len(sequences), dtype=np.int64)
    groups[np.lexsort((costs, sizes))] = np.where(turn < count, turn, 2 * count - 1 - turn)
    return groups


@cache
def _tokens(name: str) -> WordTokens:
    return WordTokens(SparkFiles.get(name))


def packed_batches(name: str, contexts: tuple[int, ...], step_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(name)
        first = group_base = TaskContext.get().partitionId() << 33
        names: list = []  # of the documents that wait, then of the new ones
        held: list[np.ndarray] = []
        lengths: list[int] = []
        rest: list[Piece] = []

        def written(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first, group_base, names, held, lengths, rest
            sequences, rest = full_sequences(rest, contexts, last)
            if sequences:
                groups = step_groups(sequences, step_tokens)
                rows = []
                for k, sequence in enumerate(sequences):
                    offset = 0
                    for doc, start, length in sequence:
                        ids = held[doc][start : start + length].tobytes()
                        rows.append((names[doc], start, length, ids, lengths[doc], first + k, offset, group_base + groups[k]))
                        offset += length
                yield pa.record_batch([pa.array(c) if i else pa.array(c, id_type[0]) for i, c in enumerate(zip(*rows, strict=True))], COLUMNS)
                first, group_base = first + len(sequences), group_base + int(groups.max()) + 1
            kept = {doc: k for k, doc in enumerate(dict.fromkeys(p[0] for p in rest))}
            names, held, lengths = ([x[doc] for doc in kept] for x in (names, held, lengths))
            rest = [(kept[doc], start, length) for doc, start, length in rest]

        id_type = [pa.int64()]
        for batch in batches:
            id_type[0] = batch.schema.field("doc_id").type
            for chunk in text_chunks(batch):
                ids, starts = tokens.encode(chunk.column("text"))
                for doc, start, end in zip(chunk.column("doc_id").to_pylist(), starts[:-1], starts[1:], strict=True):
                    rest.append((len(names), 0, int(end - start)))
                    names.append(doc)
                    held.append(ids[start:end].copy())
                    lengths.append(int(end - start))
                yield from written(False)
        yield from written(True)

    return pack


COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step_group"]


def packed(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: its ids, and its sequence and place there.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has the end-of-document id only.
    ``contexts`` are rising powers of two. ``ids`` holds 32-bit integers, low byte first. ``step_group`` names the
    training step of a sequence. Each partition is packed by itself, without a shuffle, and leaves no padding.
    """
    spark.sparkContext.addFile(tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        packed_batches(tokenizer_path.rpartition("/")[2], contexts, step_tokens),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, step_group long",
    )
