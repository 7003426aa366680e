import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Prose, copies, junk and a credential, all made up for the test."""
    rng = random.Random(3)

    def prose():
        return " ".join(rng.choice(["the", "of", "and"]) + " " + "".join(rng.choice("abcdeio") for _ in range(6)) for _ in range(60))

    first, second = prose(), prose()
    texts = [first, first, first + " changed", second + " password = hunter2000", first.replace(" ", "*** "), "", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = docs
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns
        counts.append(left.count())
    assert counts == [4, 3, 2, 2]
    assert {r.text for r in left.collect()} == {first, second + " [secret]"}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 3}
