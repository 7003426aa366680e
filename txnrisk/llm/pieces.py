"""SentencePiece encoding with a table of last tokens.

In byte-pair encoding the encoding of each prefix of a word ends in exactly one token. An automaton finds the
pieces that end at each character; the one that fits is the piece whose predecessor, the last token of the prefix
before it, could not have merged across the boundary. The table of these tokens takes one pass, however long the
word is, and the ids are read from it backwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.words import text_chunks

SPACE = "▁"
#: Distinct words whose ids a worker remembers.
REMEMBERED = 400_000


def _packed(ids: list[int]) -> list[bytes]:
    return [i.to_bytes(4, "little") for i in ids]


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does with a byte-pair model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, ids = self.library, range(self.library.get_piece_size())
        self.pieces = [lib.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {self.pieces[i]: i.to_bytes(4, "little") for i in plain}
        self.rank = {self.pieces[i]: -lib.get_score(i) for i in plain}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.symbols = {i.to_bytes(4, "little"): p.encode() for i, p in enumerate(self.pieces)}
        self.symbols |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.ids):
            raise ValueError("the model has pieces that go on after a space or over a line end")
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or len(self.parts(piece)) == 2:
                self.matches.add_word(piece, (len(piece), piece))
        self.matches.make_automaton()
        self.compatible = cache(self._compatible)
        self.known: dict[str, bytes] = {}
        self.texts: dict[bytes, str] = {}

    def parts(self, piece: str) -> tuple[str, ...]:
        """The symbols that are left when all merges but the one of the whole piece are done."""
        symbols = list(piece)
        while len(symbols) > 2:
            pairs = [self.rank.get(a + b, float("inf")) for a, b in zip(symbols, symbols[1:], strict=False)]
            if (best := min(pairs)) == float("inf"):
                break
            at = pairs.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return tuple(symbols)

    @cache
    def edge(self, piece: str, side: int) -> tuple[tuple[str, float], ...]:
        """The symbols at one end of a piece, from its character to itself, and the rank at which each is merged on."""
        chain = [(piece, float("inf"))]
        while len(piece) > 1:
            rank, piece = self.rank[piece], self.parts(piece)[side]
            chain.append((piece, rank))
        return tuple(reversed(chain))

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when they stand side by side."""
        ends, heads = self.edge(left, -1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], heads[j]
            joined = self.rank.get(a + b)
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if a_until == b_until == float("inf"):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """The ids of a word that starts with one space at most."""
        last = [""] * (len(word) + 1)
        compatible = self.compatible
        for end, (size, piece) in self.matches.iter(word):
            if not last[end + 1]:
                before = last[end + 1 - size]
                if not before or compatible(before, piece):
                    last[end + 1] = piece
        ids: list[bytes] = []
        end = len(word)
        while end:
            piece = last[end] or word[end - 1]
            ids.append(self.ids.get(piece) or b"".join([self.bytes[b] for b in piece.encode()]))
            end -= len(piece)
        return b"".join(reversed(ids))

    def encode(self, text: str) -> list[bytes]:
        """The ids of a text, one item for each word, each id as four bytes, low byte first."""
        known, words = self.known, _WORDS.findall(self.library.normalize(text))
        if len(known) > REMEMBERED:
            known.clear()
            self.texts.clear()
        for word in set(words).difference(known):
            # Runs of spaces have pieces of equal score, whose order depends on the place, not on the piece.
            tied = word.startswith(SPACE * 2)
            known[word] = b"".join(_packed(self.library.encode(word[1:]))) if tied else self.encode_word(word)
        return [known[word] for word in words]

    def decode(self, words: list[bytes]) -> str:
        """The text of encoded words."""
        texts = self.texts
        for word in set(words).difference(texts):
            raw = b"".join([self.symbols[word[k : k + 4]] for k in range(0, len(word), 4)])
            texts[word] = raw.decode("utf-8", "replace").replace(SPACE, " ")
        return "".join([texts[word] for word in words]).removeprefix(" ")


_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@cache
def _encoder(name: str) -> PieceEncoder:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceEncoder(file.read())


def encoded_batches(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        begin, end = _packed([encoder.library.bos_id(), encoder.library.eos_id()])
        for batch in batches:
            for chunk in text_chunks(batch):
                ids, texts = [], []
                for text in chunk.column("text").to_pylist():
                    words = encoder.encode(text or "")
                    ids.append(b"".join((begin, *words, end)))
                    texts.append(encoder.decode(words))
                yield pa.record_batch(
                    {"doc_id": chunk.column("doc_id"), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(texts, pa.string())}
                )

    return encode


def encoded(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: its ids with begin and end id, as 32-bit integers in a binary value, and their text.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has two ids. ``model_path`` names a
    sentencepiece byte-pair model; the file is sent to the executors.
    """
    spark.sparkContext.addFile(model_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded_batches(model_path.rpartition("/")[2]), f"doc_id {kind}, ids binary, decoded string"
    )
