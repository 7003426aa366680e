import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from txnrisk.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(2)
    bits = "The And, it's we'LL don't 12 3a É ÿ × ÷ ª µ 😀 é İ Σ. <|endoftext|> <|EndOfText|> x<|startoftext|>y ### \x85 \x1c ﬁ".split(" ")
    texts = [None, "", " ", "x" * 9000, "word " * 7000]
    return texts + [rng.choice([" ", "\n", " \t"]).join(rng.choice(bits) for _ in range(rng.randint(1, 1500))) for _ in range(150)]


@pytest.mark.parametrize("parts", [1, 4])
def test_each_id_lies_in_one_full_sequence(spark, tokenizer, parts):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, start int").repartition(parts)
    rows = packing.packed(spark, docs, tokenizer).collect()
    library, pieces, sequences = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        ids = b"".join(r.ids for r in own)
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == want
        assert {r.doc_tokens for r in own} == {len(want)}
    tokens = defaultdict(int)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        size = sum(r.length for r in own)
        assert size <= 2048 and size & (size - 1) == 0
        assert len({r.step_group for r in own}) == 1
        tokens[own[0].step_group] += size


def test_documents_that_fit_stay_whole():
    sequences, rest = packing.full_sequences([(0, 0, 200), (1, 0, 900), (2, 0, 56), (3, 0, 124), (4, 0, 5000)], packing.CONTEXTS, False)
    assert [(4, 0, 2048)] in sequences and [(4, 2048, 2048)] in sequences
    assert sum(p[2] for s in sequences for p in s) + sum(p[2] for p in rest) == 6280


def test_step_groups_get_like_lengths():
    sequences = [[(0, 0, size)] for size in (2048, 256) for _ in range(64)]
    groups = packing.step_groups(sequences, 8 * 2304)
    assert {(list(groups[:64]).count(g), list(groups[64:]).count(g)) for g in set(groups)} == {(8, 8)}


def test_empty_table(spark, tokenizer):
    assert packing.packed(spark, spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
