import random
from collections import Counter

import pytest

from txnrisk.llm import repeats


def expected(texts):
    """Spans by counting every string of 200 bytes."""
    data = [(t or "").encode() for t in texts]
    often = Counter(d[s : s + 200] for d in data for s in range(len(d) - 199))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for s in range(len(d) - 199):
            if often[d[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        found.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), bytes(gone)))
    return found


def made_up_texts():
    """Texts invented for the test: shared passages of about 200 bytes, edited copies, periodic and short texts."""
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("aeénst \nü") for _ in range(n))

    passages = [prose(n) for n in (120, 150, 170, 185, 199, 200, 201, 260, 600)]
    texts = [None, "", "x", "ab" * 150, "ab" * 101, "c" * 199, "c" * 200, "d" * 201, prose(3000)]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.4 else prose(rng.randint(0, 300)) for _ in range(5)))
    for _ in range(10):
        copy = list(texts[8])
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(3000)] = "#"
        texts.append("".join(copy))
    return texts


@pytest.mark.parametrize(("batches", "contents"), [(1, 20_000), (5, 20_000), (2, 3)])
def test_removed_bytes_equal_a_count_of_all_strings(spark, batches, contents, monkeypatch):
    monkeypatch.setattr(repeats, "CONTENTS", contents)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, kept string").repartition(3)
    rows = {r.doc_id: r for r in repeats.without_repeats(spark, docs, batches, 4).collect()}
    assert len(rows) == len(texts)
    for i, (kept, gone) in enumerate(expected(texts)):
        assert bytes(rows[i].kept) == kept, i
        marks = bytearray(len(gone))
        for span in rows[i].removed:
            marks[span.start : span.end] = b"\1" * (span.end - span.start)
        assert bytes(marks) == gone
        assert len(rows[i].removed) == len([x for x in gone.split(b"\0") if x])
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("suffixes_")]


def test_long_texts_repeated_rows_and_empty_table(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefgh") for _ in range(2_300_000))
    shared = text[repeats.STRETCH - 150 : repeats.STRETCH + 150]
    docs = spark.createDataFrame([(1, text), (2, shared), (3, text[:500][::-1]), (3, text[:500][::-1])], "doc_id long, text string")
    left = sorted((r.doc_id, len(r.kept)) for r in repeats.without_repeats(spark, docs, 2, 2).collect())
    assert left == [(1, 2_299_700), (2, 0), (3, 500), (3, 500)]
    assert repeats.without_repeats(spark, docs.limit(0), 2, 2).count() == 0


def test_a_repeated_row_is_no_second_place(spark):
    """Texts made up for the test: pairs that share a passage too short to be removed, one of each pair in two rows."""
    rng = random.Random(10)

    def prose(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    rows = []
    for i in range(0, 40, 2):
        shared = prose(rng.randint(100, 199))
        one, other = ((i + k, prose(300) + shared + prose(300)) for k in range(2))
        rows += [one, one, other]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, bytes(r.kept).decode()) for r in repeats.without_repeats(spark, docs, 2, 2).collect()]
    assert sorted(left) == sorted(rows)
