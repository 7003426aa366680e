import random
from hashlib import sha256

import pytest

from txnrisk.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, key string, n string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(digests, place):
    """The root over some digests, and at each level the run that holds one of them and its place there."""
    way = []
    while len(digests) > 1:
        start = place // 8 * 8
        way.append((digests[start : start + 8], place - start))
        digests = [h("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
        place //= 8
    return digests[0], way


def expected(rows):
    by_language = {}
    for row in rows:
        by_language.setdefault(row[2], []).append((row[0], leaf(*row[:5]), row))
    languages = sorted(by_language, key=lambda x: (x is not None, (x or "").encode()))
    for own in by_language.values():
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    subroots = [climb([x[1] for x in by_language[name]], 0)[0] for name in languages]
    found = []
    for at, name in enumerate(languages):
        digests = [x[1] for x in by_language[name]]
        for place, (doc_id, own, row) in enumerate(by_language[name]):
            root, upper = climb(subroots, at)
            way = climb(digests, place)[1] + upper
            node = leaf(*row[:4], row[5])
            for run, i in way:
                node = h("".join([*run[:i], node, *run[i + 1 :]]))
            siblings = "".join(x for run, i in way for k, x in enumerate(run) if k != i)
            found.append((doc_id, own, subroots[at], root, h(siblings), node, node == root))
    return found


def made_up_rows(sizes):
    rng, rows = random.Random(3), []
    for lang, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Ärger im Text", "Plain text", "lower case only", "x" * 3])
            received = text if rng.random() < 0.6 else rng.choice([None, "other"])
            rows.append((len(rows) * 7 % 1009, rng.choice([None, "a:b"]), lang, rng.choice([None, 12]), text, received, "k", "n"))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("levels", [1, 4])
def test_tree_proofs_and_changed_documents_equal_those_of_a_plain_tree(spark, levels):
    sizes = {None: 9, "": 1, "de": 8, "en": 530, "es": 65, "é": 3, "a": 2, "b": 1, "c": 64, "d": 1}
    rows = made_up_rows(sizes)
    found = merkle.audited(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), "received", levels)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_repeated_rows_missing_ids_and_long_texts(spark):
    rows = [(None, "s", "en", 1, "t", "t", "", ""), (4, "s", "en", 1, "t", "t", "", ""), (4, "s", "en", 1, "t", "t", "", "")]
    rows += [(4, "s", "en", 1, "other", "Other", "", ""), (5, "s", "en", 1, "long " * 400_000, None, "", "")]
    found = merkle.audited(spark, spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_unchanged_documents_fit_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame(made_up_rows({"en": 20}), SCHEMA)
    assert {r.verified for r in merkle.audited(spark, docs).collect()} == {True}
    assert merkle.audited(spark, docs.limit(0)).collect() == []


def test_a_version_copies_ancestors_only():
    nodes = merkle.levels([h(str(i)) for i in range(70)], 3)
    other = merkle.levels([h("new" if i == 65 else str(i)) for i in range(70)], 3)
    assert merkle.changed(nodes, 65, h("new")) == [other[0][65], other[1][8], other[2][1], other[3][0]]
