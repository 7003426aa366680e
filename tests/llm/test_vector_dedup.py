import numpy as np
import pytest

from txnrisk.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label string, component_id string, id long, cells string"


def expected(rows):
    """Links and components by comparing every pair of vectors."""
    fit = {}
    for i, (_, vector, label, *_) in enumerate(rows):
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / max(map(abs, vector))
            fit[i] = scaled / np.sqrt((scaled**2).sum())
    links = {i: set() for i in range(len(rows))}
    for a in fit:
        for b in fit:
            if a != b and rows[a][2] == rows[b][2] and len(fit[a]) == len(fit[b]) and fit[a] @ fit[b] >= 0.98:
                links[a].add(b)
    found = []
    for i, row in enumerate(rows):
        reached, queue = {i}, [i]
        while queue:
            more = links[queue.pop()] - reached
            reached |= more
            queue += more
        least = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        found.append((row[0], len(links[i]), least, row[0] == least))
    return found


def made_up_rows(size=24):
    """Vectors made up for the test: families around some centres, exact copies, and odd ones."""
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=size).tolist() for _ in range(60)]
    for spread in (0.05, 0.1, 0.12, 0.15):
        centre = rng.normal(size=size)
        vectors += [(centre + rng.normal(size=size) * spread).tolist() for _ in range(25)]
    vectors += vectors[60:75] * 3 + [[x * 1e200 for x in v] for v in vectors[60:64]] + [[x * 1e-200 for x in v] for v in vectors[60:64]]
    rows = [[i, v, "ab"[i % 7 == 0]] for i, v in enumerate(vectors, 10)]
    odd = [None, [], [0.0] * size, [1.0, None], [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [2.0], [3.0], [-3.0], [1.0, 1.0]]
    rows += [[1000 + i, v, "a"] for i, v in enumerate(odd * 2)]
    rows += [[2000, vectors[60], None], [2001, vectors[60], None], [None, vectors[60], "a"], [11, vectors[1], "a"], [None, None, None]]
    order = rng.permutation(len(rows))
    return [(*rows[i], "x", 1, "y") for i in order]


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_links_and_components_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rows = made_up_rows()
    found = vector_dedup.linked_vectors(spark, spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))


def test_empty_table(spark):
    assert vector_dedup.linked_vectors(spark, spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("rows", [1, 10_000, 10**7, 10**10])
def test_layout_finds_pairs_at_the_threshold_at_every_size(rows):
    bits, tables, apart = vector_dedup.layout(rows, 0.98)
    agree = 1 - np.arccos(0.98) / np.pi
    assert (1 - agree**bits) ** tables <= vector_dedup.MISSED
    assert tables < 80 and apart < bits * tables / 4
