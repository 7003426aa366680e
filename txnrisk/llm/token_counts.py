"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of about ``LEAF`` characters at places where the tokenizer always starts a new word.
A segment tree over the leaves holds their numbers of tokens and characters. An edit encodes only the leaves it
touches, and a neighbour if it reaches a leaf's border, and updates the sums on the way to the root. The leaves can be
stored with the edited text, so that the next edit, in a later job, goes on from them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.words import text_chunks

LEAF = 512
#: Characters on each side of an edit on which the split into words can depend.
CONTEXT = 2
#: How the byte-level vocabulary splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BORDER = re.compile(r"(?<=\S) (?=\S)")
Edit = tuple[int, int, str]  # start, end, replacement
Leaf = tuple[int, int]  # characters, tokens


def _parts(text: str) -> list[str]:
    """The text cut at places where a new word always starts, after ``LEAF`` characters or more."""
    starts = [0]
    while border := _BORDER.search(text, starts[-1] + LEAF):
        starts.append(border.start())
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]


class TokenTree:
    """Sums of tokens over the leaves of one document, as a binary tree in one list; node 1 is the root.

    ``leaves`` takes up a stored tree: the characters and tokens of each leaf, as ``stored`` gives them. Without it, or
    if the characters don't add up to the text, all leaves are encoded.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[Leaf] | None = None):
        self.text, self.count, self.encoded = text, count, 0
        if leaves and sum(chars for chars, _ in leaves) == len(text):
            self._plant(leaves)
        else:
            self._plant([(len(part), count(part)) for part in _parts(text)])

    def _plant(self, leaves: list[Leaf]) -> None:
        self.lengths = [chars for chars, _ in leaves]
        self.sums = [0] * len(leaves) + [tokens for _, tokens in leaves]
        for node in range(len(leaves) - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self.sums[1]

    @property
    def stored(self) -> list[Leaf]:
        """The characters and tokens of each leaf that isn't empty, from which a later edit can go on."""
        return [leaf for leaf in zip(self.lengths, self.sums[len(self.lengths) :], strict=True) if leaf[0]]

    def _put(self, leaf: int, chars: int, tokens: int) -> None:
        self.lengths[leaf] = chars
        node = leaf + len(self.lengths)
        change = tokens - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: list[Edit]) -> None:
        """Applies edits to the text and its counts; more edits of the new text may follow.

        Places refer to the text before this call; an edit that overlaps an earlier one is skipped. Insertions at one
        place keep their order.
        """
        ends = list(accumulate(self.lengths))
        groups: list[tuple[int, int, list[Edit]]] = []  # first leaf, last leaf, edits
        leaf = done = 0
        for start, end, new in sorted(edits, key=lambda edit: edit[:2]):
            if start < done or end < start or end > len(self.text):
                continue
            done = end
            while leaf + 1 < len(ends) and ends[leaf] + CONTEXT <= start:
                leaf += 1
            last = leaf
            while last + 1 < len(ends) and ends[last] < end + CONTEXT:
                last += 1
            if groups and groups[-1][1] >= leaf:
                first, before, own = groups.pop()
                groups.append((first, max(before, last), [*own, (start, end, new)]))
            else:
                groups.append((leaf, last, [(start, end, new)]))
        whole, done, grown = [], 0, {}
        for first, last, own in groups:
            at = ends[first] - self.lengths[first]
            whole.append(self.text[done:at])
            pieces = []
            for start, end, new in own:
                pieces += [self.text[at:start], new]
                at = end
            done = ends[last]
            region = "".join([*pieces, self.text[at:done]])
            whole.append(region)
            self.encoded += len(region)
            leaves = [(len(part), self.count(part)) for part in _parts(region)]
            if len(leaves) > last - first + 1:
                grown[last] = leaves[last - first + 1 :]
            for other in range(first, last + 1):
                self._put(other, *(leaves[other - first] if other - first < len(leaves) else (0, 0)))
        self.text = "".join([*whole, self.text[done:]])
        if grown:
            leaves = zip(self.lengths, self.sums[len(self.lengths) :], strict=True)
            self._plant([part for i, leaf in enumerate(leaves) for part in (leaf, *grown.get(i, ()))])


@cache
def _counter(name: str) -> Callable[[str], int]:
    with open(SparkFiles.get(name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def masked_addresses(text: str) -> list[Edit]:
    """Edits that replace each e-mail address by a placeholder."""
    return [(m.start(), m.end(), "[email]") for m in _ADDRESS.finditer(text)] if "@" in text else []


def recounted(
    spark: SparkSession,
    docs: DataFrame,
    ranks_path: str,
    edits: Callable[[str], list[Edit]] = masked_addresses,
    leaves: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its tokens before and after the edits that ``edits`` gives for its text.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has no tokens. Rows that repeat an id are
    counted each on their own. ``ranks_path`` names a byte-level vocabulary in tiktoken's format. ``n_encoded`` counts
    the characters encoded again for the edits.

    ``text`` and ``leaves`` of the result hold the edited text and its tree. To edit further without encoding whole
    texts again, pass the stored result as ``docs`` and name its tree column in ``leaves``. A missing tree, or one whose
    length isn't that of its text, is built anew.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            for chunk in text_chunks(batch):
                rows, texts, trees = [], [], []
                kept = chunk.column("leaves").to_pylist() if leaves else [None] * chunk.num_rows
                for text, known in zip(chunk.column("text").to_pylist(), kept, strict=True):
                    tree = TokenTree(text or "", counter, known and [(leaf["chars"], leaf["tokens"]) for leaf in known])
                    before, changes = tree.tokens, edits(text or "")
                    tree.edit(changes)
                    rows.append((before, len(changes), tree.tokens, tree.encoded))
                    texts.append(tree.text)
                    trees.append([{"chars": chars, "tokens": tokens} for chars, tokens in tree.stored])
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                columns += [pa.array(texts, pa.string()), pa.array(trees, LEAVES)]
                yield pa.record_batch([chunk.column("doc_id"), *columns], ["doc_id", *COUNTS, "text", "leaves"])

    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rpartition("/")[2]
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", "text", *([docs[leaves].alias("leaves")] if leaves else []))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return read.mapInArrow(count, f"doc_id {kind}, {counts}, text string, leaves array<struct<chars: int, tokens: int>>")


COUNTS = ("n_tokens", "n_edits", "n_tokens_after", "n_encoded")
LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
