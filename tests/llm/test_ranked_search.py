import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import ranked_search


def split(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def expected(docs, items, top=10):
    """Scores of every document for every item, one at a time."""
    vectors = [(i, Counter(split(text))) for i, text in docs]
    n_docs, length = sum(1 for _, v in vectors if v), sum(v.total() for _, v in vectors)
    holding = Counter(term for _, v in vectors for term in v)
    found = []
    for item, text in set(items):
        scored = []
        for i, v in vectors:
            m = 25 + 75 * v.total() * n_docs // length if v else 0
            score = 0
            for term in split(text):
                if v[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += w * (1_000_000_000 * v[term] // (1000 * v[term] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts(n, seed):
    """Texts made up for the test from common and rare words, some of them copies."""
    rng = random.Random(seed)
    words = [f"{a}{b}{k}" for a in "aÀzß" for b in ("", "x", "Y") for k in range(25)]
    texts = [rng.choice([" ", "-", "\n", "_"]).join(rng.choice(words[: rng.choice([8, 60, 300])]) for _ in range(rng.randint(1, 80))) for _ in range(n)]
    return texts + texts[: n // 5]


@pytest.mark.parametrize("parts", [1, 5])
def test_ranking_equals_that_of_every_score(spark, monkeypatch, parts):
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 4000 // parts)
    texts = made_up_texts(900, 1) + [None, "", " .,", "a0 " * 100_000, "ÀX3"]
    docs = [(i * 7919 % 100_003, text) for i, text in enumerate(texts)] + [(5, texts[3])] * 2
    items = [(i, text) for i, text in enumerate(made_up_texts(20, 2))] + [(50, None), (51, ""), (52, "a0 A0 unheard"), (52, "a0 A0 unheard")]
    given = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items if i != 50 or t is None], "item_id long, text string, doc_id int")
    found = ranked_search.ranked(spark, given.repartition(parts), asked)
    assert sorted(map(tuple, found.collect())) == expected(docs, items)


def test_pieces_and_blocks_skip_only_what_cannot_reach_the_top():
    """Many small blocks, each bounded by its summary, leave the ranking as it is."""
    texts, items = made_up_texts(1500, 3), made_up_texts(12, 4)
    vectors = [Counter(split(t)) for t in texts]
    vocabulary = {term: k for k, term in enumerate(sorted({x for t in items for x in split(t)}))}
    rows = [[(vocabulary[x], c) for x, c in v.items() if x in vocabulary] for v in vectors]
    kept = [i for i, row in enumerate(rows) if row]
    starts = np.cumsum([0] + [len(rows[i]) for i in kept])
    codes, impacts = np.array([pair for i in kept for pair in rows[i]]).T
    piece = ranked_search.Piece(starts, codes, impacts * 1000, len(vocabulary))
    weights = np.zeros((len(vocabulary), len(items)))
    for k, text in enumerate(items):
        for term in split(text):
            weights[vocabulary[term], k] += 1 + vocabulary[term] % 50
    scored = []
    scores = piece.scores
    piece.scores = lambda docs, w: scored.append(len(docs)) or scores(docs, w)
    best = ranked_search.Best(len(items), 10)
    ranked_search.search(piece, np.array(kept), weights, best)
    for k in range(len(items)):
        every = scores(np.arange(len(kept)), weights[:, k].astype(int))
        assert best.found[k][0].tolist() == sorted(every[every > 0].tolist(), reverse=True)[:10]
    assert sum(scored) < len(kept) * len(items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(spark, docs.limit(0), items).collect() == []
    assert ranked_search.ranked(spark, docs, items.limit(0)).collect() == []
