import random
import re
from collections import Counter

from txnrisk.llm import quality_rules


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_recount(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a b", "a a a", "a a a a", "x y z\nx y z\n\nx y z ", "é😀 #*<b> c\u0085d | & ", "\ta\x0bb\x0cc\rd\x1ce"]
    for n in (10, 60, 300, 5000):
        texts += ["".join(rng.choice(["a", "b", "cd", "#"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(n)) for _ in range(5)]
        texts += [" ".join(str(rng.randrange(n)) for _ in range(n))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = quality_rules.judged(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        want = counted(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.kept and row.base_failed)


def test_windows_that_share_a_hash_are_told_apart(spark, monkeypatch):
    real = quality_rules.F.xxhash64
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *columns: real(*columns) % 3)
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(k)) for _ in range(80)) for k in (3, 5, 9, 30, 1000) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.judged(docs).orderBy("doc_id").collect()
    assert [row.n_repeat_words for row in rows] == [counted(text)[4] for text in texts]


def test_clean_prose_stays_and_junk_goes(spark):
    clean = " ".join(f"the road to town{i} and its bridge{i}" for i in range(12))
    junk = [clean.replace(" ", "*** "), clean.upper().replace(" ", "!! "), "buy now " * 40, "short text", None]
    docs = spark.createDataFrame([(i, t, "keep me") for i, t in enumerate([clean, *junk])], "doc_id long, text string, failed string")
    assert [tuple(r) for r in quality_rules.passing(docs).collect()] == [(0, clean, "keep me")]
    assert quality_rules.passing(docs.limit(0)).count() == 0


def test_plan_has_no_python_and_no_shuffle(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = quality_rules.judged(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_results_can_be_filtered(spark, tmp_path):
    spark.createDataFrame([(1, "short"), (2, "the road and the town " * 3)], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert quality_rules.judged(docs).where("not kept").count() == 2
    assert quality_rules.passing(docs).count() == 0
