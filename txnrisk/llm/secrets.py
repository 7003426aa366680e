"""Scans for credentials in text, including those whose parts are only telling together.

Some strings are secrets by themselves: assigned passwords, access keys and long hexadecimal keys. Others are weak
candidates: a bare random string, a user name, a host. An interval join within each document brings each weak
candidate together with the nearest complementary part; it is reported only if that lies in its scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.words import text_chunks

#: Characters between two parts of one credential, at most.
SCOPE = 200

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates by their kind. The random string has upper and lower case letters and digits.
_WEAK = {
    "identifier": re.compile(r"""\b(?:user|username|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.ASCII | re.IGNORECASE),
    "random": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}"),
    "endpoint": re.compile(r"\b(?:https?|s3|jdbc:\w+|ftp|ssh|redis|mongodb)://[\w.:-]+", re.ASCII),
}
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")
BASE_KINDS = KINDS[:3]
#: What must lie in the scope of a weak candidate, one kind of each group.
_IDENTIFIERS, _SECRETS = ("access", "identifier"), ("assign", "hex", "random")
_NEEDS = {"identifier": (_SECRETS,), "random": (_IDENTIFIERS,), "endpoint": (_IDENTIFIERS, _SECRETS)}


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


def certain_spans(text: str) -> list[Span]:
    """Strings that are secrets by themselves; matches of one kind don't overlap."""
    spans = [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        spans += [Span(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 6]
    return sorted(spans)


def linked_spans(text: str, certain: list[Span]) -> list[Span]:
    """Weak candidates with complementary parts in their scope, outside the certain spans."""
    weak = [Span(m.start(), KINDS.index(kind), m.end()) for kind, form in _WEAK.items() for m in form.finditer(text)]
    if not weak:
        return []
    parts: dict[tuple[str, ...], list[Span]] = {
        group: sorted(s for s in certain + weak if KINDS[s.kind] in group) for group in (_IDENTIFIERS, _SECRETS)
    }
    ends = {group: sorted(s.end for s in spans) for group, spans in parts.items()}
    starts = {group: [s.start for s in spans] for group, spans in parts.items()}

    def near(span: Span, group: tuple[str, ...]) -> bool:
        after = bisect_left(starts[group], span.end)
        before = bisect_left(ends[group], span.start + 1) - 1
        return (after < len(starts[group]) and starts[group][after] - span.end <= SCOPE) or (
            before >= 0 and span.start - ends[group][before] <= SCOPE
        )

    taken_starts, taken_ends, reach = [], [], 0
    for span in certain:
        reach = max(reach, span.end)
        taken_starts.append(span.start)
        taken_ends.append(reach)

    def free(span: Span) -> bool:
        at = bisect_left(taken_starts, span.end) - 1
        return at < 0 or taken_ends[at] <= span.start

    return [s for s in weak if free(s) and all(near(s, group) for group in _NEEDS[KINDS[s.kind]])]


def secret_spans(text: str) -> list[Span]:
    certain = certain_spans(text)
    return sorted(certain + linked_spans(text, certain))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    for batch in batches:
        for chunk in text_chunks(batch):
            found = [
                [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in secret_spans(text or "")]
                for text in chunk.column("text").to_pylist()
            ]
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "spans": pa.array(found, pa.list_(kind))})


def scanned(docs: DataFrame) -> DataFrame:
    """One row per document with its ``spans`` (kind, start, end), in order; places count characters.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text has no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>"
    )


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    pieces, done = [], 0
    for span in secret_spans(text):
        if span.start >= done:
            pieces += [text[done : span.start], mark]
        done = max(done, span.end)
    return "".join([*pieces, text[done:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; nulls stay null, and other columns stay as they are."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                at = chunk.schema.get_field_index("text")
                texts = [None if t is None else redact(t) for t in chunk.column(at).to_pylist()]
                yield chunk.set_column(at, chunk.schema.field(at), pa.array(texts, chunk.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
