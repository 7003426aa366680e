"""Splitting columns of text into words, many rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``limit`` bytes each, or one row where a text is longer."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


class Words:
    """The words of many texts, each stored as a number into a list of distinct words.

    Words are runs of anything but space and the control characters tab to carriage return.
    ``starts[i]:starts[i + 1]`` are the words of text ``i``; a null text has none.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        codes = np.asarray(coded.indices)
        offsets = np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()
        blank = pc.index(coded.dictionary, "").as_py()
        if blank >= 0:
            real = codes != blank
            offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
            codes = codes[real]
        self.starts, self.codes, self.distinct = offsets, codes, coded.dictionary


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers in which every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
