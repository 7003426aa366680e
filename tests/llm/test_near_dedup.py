import random
import re

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import near_dedup


def expected(rows, percent):
    """Components by comparing every pair of sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def made_up_rows():
    """Texts invented for the test: families of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 6)))

    texts = [None, "", " \t\n", "one", "One", "one two", "one two three four", "one two three four five", "a a a a a a a a"]
    for size in (30, 60, 150, 150, 400):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(2, size // 40))):
                copy[rng.randrange(size)] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += texts[5:40] + [" ".join(word() for _ in range(50)) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_those_of_all_pairs(spark, percent, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in near_dedup.near_copies(spark, docs, percent).collect()}
    assert found == expected(rows, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 6)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in near_dedup.near_copies(spark, docs, 85).collect()}
    assert found == expected(rows, 85)


def test_one_document_of_each_component_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "x"), (2, text + " more", "y"), (9, None, "z"), (None, "alone in the world here", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    left = near_dedup.without_near_copies(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r.component_id for r in left.collect()) == ["n", "y", "z"]


def test_empty_table(spark):
    assert near_dedup.near_copies(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_at_the_threshold_with_unlike_signatures_are_linked(spark):
    """Of many made-up pairs with a similarity of 0.80, those whose signatures agree least but share a region."""
    pairs = []
    for i in range(6000):
        words = [f"{i}w{k}" for k in range(54)]
        pairs += [" ".join(words), " ".join(words[:44])]
    batch = pa.record_batch({"doc_id": range(len(pairs)), "name": range(len(pairs)), "text": pairs})
    signed = pa.Table.from_batches(near_dedup.signatures(iter([batch])))
    hashes = np.frombuffer(b"".join(signed["signature"].to_pylist()), np.uint16).reshape(len(pairs) // 2, 2, -1)
    same = hashes[:, 0] == hashes[:, 1]
    region = same.reshape(len(same), -1, near_dedup.DEPTH).all(axis=2).any(axis=1)
    unlike = np.flatnonzero(region & (same.sum(axis=1) <= 40) & (same.sum(axis=1) >= 38))
    assert len(unlike)
    docs = spark.createDataFrame([(int(d), pairs[d]) for i in unlike for d in (2 * i, 2 * i + 1)], "doc_id long, text string")
    assert {r.doc_id for r in near_dedup.near_copies(spark, docs, 80).where("kept").collect()} == {2 * i for i in unlike}


def test_rows_that_share_an_id_but_not_the_text_are_judged_apart(spark):
    one, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, one, "name 1"), (2, one + " more", "name 2"), (2, other, "name 3"), (4, other + " more", "name 4"), (None, one, "name 5")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, name string")
    assert sorted(r.name for r in near_dedup.without_near_copies(spark, docs).collect()) == ["name 1", "name 3"]


def test_repeated_rows_add_no_texts_to_a_group(spark):
    """Copies of a row made up for the test share one place in the comparison of whole texts."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text)] * 500 + [(2, text + " more"), (9, None)], "doc_id long, text string")
    found = near_dedup.near_copies(spark, docs).collect()
    assert len(found) == 502 and {(r.doc_id, r.component_id, r.kept) for r in found} == {(3, 2, False), (2, 2, True), (9, 9, True)}
    assert near_dedup.without_near_copies(spark, docs).count() == 2
