import os
import random

import pytest
import sentencepiece

from txnrisk.llm import pieces


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_equals_the_library_on_odd_texts(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    bits = "a b e th the in ing 1 23 é ß 😀 ▁ <0x41> <s> </s> \x00 ́ 日本 !! ... __ ﻿ ﬁ".split(" ")
    bits += [" ", " ", "  ", "    ", "\n", "\t", "\r\n", "　"]
    texts = ["", " ", "\n", "x" * 5000, " " * 3000, "ab" * 3000]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").withColumnRenamed("x", "ids")
    for row in pieces.encoded(spark, docs, model).collect():
        want = library.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_bos=True, add_eos=True)
        assert [int.from_bytes(row.ids[k : k + 4], "little") for k in range(0, len(row.ids), 4)] == want
        assert row.decoded == library.decode(want)


def test_empty_table(spark, model):
    assert pieces.encoded(spark, spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
