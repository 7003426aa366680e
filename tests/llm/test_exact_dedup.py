import hashlib
import re

from txnrisk.llm import exact_dedup


def exact_digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_groups_with_heavy_and_light_texts(spark):
    texts = ["hot  text"] * 40 + ["hot\ttext"] * 20 + [None, "", " ", "a b", "a\n b", "A b", " a b"] + [f"t{i}" for i in range(40)]
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)] + [(None, "t1", "x"), (None, "only null", "x"), (7, "same", "x"), (7, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    clean = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, _ in rows]
    want = []
    for i, t in clean:
        ids = [j for j, u in clean if u == t]
        keep = min((j for j in ids if j is not None), default=None)
        want.append((i, keep, len(ids), i == keep, exact_digest(t)))
    for share in (0.1, 0.9):
        found = [tuple(r) for r in exact_dedup.copy_groups(spark, docs, share).collect()]
        assert sorted(found, key=str) == sorted(want, key=str)
    left = exact_dedup.without_copies(spark, docs)
    assert left.columns == docs.columns
    stay = {(w[1], w[4]) for w in want}
    assert sorted(map(str, stay)) == sorted(str((r.doc_id, exact_digest(r.text))) for r in left.collect())


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rows = [(3, "copied"), (5, "copied"), (5, "alone"), (5, "alone")]
    left = exact_dedup.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == [(3, "copied"), (5, "alone")]


def test_heavy_groups_are_verified_and_few(spark):
    digests = spark.range(3000).selectExpr("id as doc_id", "cast(if(id % 3 = 0, 0, id) as string) as text_sha256")
    assert [tuple(r) for r in exact_dedup.heavy_groups(digests, 0.01).collect()] == [("0", 1000, 0)]


def test_empty_table(spark):
    assert exact_dedup.copy_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
