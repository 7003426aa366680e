import base64
import os
import random

import pytest
import tiktoken

from txnrisk.llm import token_counts


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=token_counts.WORDS, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def test_edited_counts_equal_a_full_count(count, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 12)
    rng = random.Random(6)
    bits = [" ", " ", "  ", "\n", "a", "word", "Ünï", "12", "'s", "'", "!?", "\u3000", "\x1c", "\x85", "日本"]

    def prose(n):
        return "".join(rng.choice(bits) for _ in range(n))

    for _ in range(4000):
        text = prose(rng.randint(0, 60))
        tree = token_counts.TokenTree(text, count)
        assert tree.tokens == count(text)
        for _ in range(3):
            cuts = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4)))
            edits = [(a, b, prose(rng.choice([0, 1, 3, 60]))) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
            tree.edit(edits)
            for start, end, new in reversed(edits):
                text = text[:start] + new + text[end:]
            assert (tree.text, tree.tokens) == (text, count(text)), (text, edits)
            if rng.random() < 0.5:
                tree = token_counts.TokenTree(text, count, tree.stored)


def test_only_touched_leaves_are_encoded_again(count):
    text = "some plain words here " * 5000
    tree = token_counts.TokenTree(text, count)
    tree.edit([(40_000, 40_004, "other")])
    assert 0 < tree.encoded < 3 * token_counts.LEAF
    encoded = []
    later = token_counts.TokenTree(tree.text, lambda part: encoded.append(len(part)) or count(part), tree.stored)
    later.edit([(90_000, 90_000, "more words " * 200)])
    assert later.tokens == count(later.text) and sum(encoded) < 2200 + 3 * token_counts.LEAF
    assert max(chars for chars, _ in later.stored) < 2 * token_counts.LEAF


def test_table(spark, ranks, count):
    text = "write to made.up@mail.example.com today"  # an address made up for the test
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0)], "doc_id long, text string, n_tokens int")
    after = count("write to [email] today")
    want = [(1, 0, 0, 0), (2, 0, 0, 0), (3, count(text), 1, after), (3, count(text), 1, after)]
    assert [tuple(r)[:4] for r in token_counts.recounted(spark, docs, ranks).collect()] == want
    assert token_counts.recounted(spark, docs.limit(0), ranks).count() == 0


def test_a_later_job_goes_on_from_stored_trees(spark, ranks, count):
    docs = spark.createDataFrame([(1, None), (2, "plain words " * 900), (3, "short")], "doc_id long, text string")
    first = token_counts.recounted(spark, docs, ranks, lambda text: [(0, 0, "new ")])
    kept = first.selectExpr("doc_id", "text", "if(doc_id = 3, null, leaves) AS tree", "'x' AS leaves")
    rows = token_counts.recounted(spark, kept, ranks, lambda text: [(len(text), len(text), " end")], "tree").collect()
    assert [row.text for row in rows] == ["new  end", "new " + "plain words " * 900 + " end", "new short end"]
    assert [row.n_tokens_after for row in rows] == [count(row.text) for row in rows]
    assert rows[1].n_encoded < 3 * token_counts.LEAF
