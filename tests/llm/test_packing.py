import os
import random
import struct
import zlib

import numpy as np
import pytest

from spendlens.llm.packing import OpenCapacities, pack_documents, plan_best_fit, training_sequences
from spendlens.llm.vocabulary import load_vocabulary

DOCS = "doc_id long, text string, piece string, sequence_id int"


def best_fit(lengths, capacity):
    """How full each sequence gets when every piece goes, one by one, where it leaves the least room."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        fits = [s for s in sequences if sum(s) + length <= capacity]
        if fits:
            max(fits, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def test_plan_equals_placing_one_by_one():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.randint(1, 40)
        lengths = [min(capacity, draw.choice([draw.randint(1, 40), 7, 3])) for _ in range(draw.randint(1, 120))]
        plan = plan_best_fit({n: lengths.count(n) for n in lengths}, capacity)
        sequences = {}
        for number, length in enumerate(sorted(lengths, reverse=True)):
            first, sequence, each, size, offset = plan[np.searchsorted(plan[:, 0], number, side="right") - 1].tolist()
            turn, inside = divmod(number - first, each)
            sequences.setdefault(sequence + turn, []).append((offset + inside * size, length))
            assert size == length
        for pieces in sequences.values():
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sorted(sum(n for _, n in s) for s in sequences.values()) == best_fit(lengths, capacity)


def test_plan_does_not_grow_with_the_corpus():
    draw = random.Random(2)
    sizes = [len(plan_best_fit({n: draw.randint(1, most) for n in range(1, 2049)}, 2048)) for most in (10**3, 10**6, 10**9)]
    assert max(sizes) < 4 * 2048 * 11


def test_tightest_open_capacity():
    tree, rooms, draw = OpenCapacities(50), set(), random.Random(3)
    for _ in range(2_000):
        room = draw.randint(0, 50)
        rooms ^= {room}
        tree.mark(room, room in rooms)
        length = draw.randint(0, 50)
        assert tree.tightest(length) == min((r for r in rooms if r >= length), default=None)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_documents_read_back(spark, tokenizer_path):
    draw = random.Random(4)
    texts = [None, "", "one", "<|endoftext|>", "word " * 500, "a b " * 64] + ["tree " * draw.randint(1, 90) for _ in range(200)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], "x", 0), (None, "no id", "x", 0)]
    packed = pack_documents(spark.createDataFrame(rows, DOCS).repartition(5), tokenizer_path, max_tokens=64)
    found = packed.collect()
    encode = load_vocabulary(tokenizer_path).tokenizer.encode
    for doc_id, text, *_ in set(rows):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)[::rows.count((doc_id, text, "x", 0))]
        assert b"".join(r.ids for r in own) == struct.pack(f"<{len(ids)}I", *ids) and all(r.length == 64 for r in own[1:])
        assert [(r.piece, r.start) for r in own] == [(k, sum(o.length for o in own[:k])) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    sequences = training_sequences(packed).collect()
    lengths = [r.length for r in found]
    assert sorted(sum(r.lengths) for r in sequences) == best_fit(lengths, 64)
    ids = {r.sequence_id: r.ids for r in sequences}
    assert all(ids[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids for r in found)
    assert pack_documents(spark.createDataFrame([], DOCS), tokenizer_path).count() == 0
