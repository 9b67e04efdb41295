import os
import random
import struct
import zlib

import numpy as np
import pytest

import corpus_pipeline
from spendlens.llm.mixing import mixed_order
from spendlens.llm.token_counts import prefix_token_counts
from spendlens.llm.token_files import read_token_files, token_checksums, write_token_files
from spendlens.llm.vocabulary import load_vocabulary, split_units

# Made-up pieces that meet in all ways: blank runs, contractions, scripts, special strings.
PARTS = [" ", "  ", "\n", "\n\n", "a", "the", "'re", "'r", "'ve", "é", "ß", "12", "<|endoftext|>", "<|endof", ">", "!!",
         "$$$", "日本", "\t", " ", "\x1f", "\x85", "\xa0", "'", "internationalization", "\r\n", "😀", "_", "Tion"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(count)]


def test_ids_equal_the_librarys(tokenizer_path):
    vocabulary = load_vocabulary(tokenizer_path)
    for text in texts(400, 1):
        ids = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode([text]) == [struct.pack(f"<{len(ids)}I", *ids)], text
        if not vocabulary.has_special(text):
            assert "".join(split_units(text)) == text


def test_count_at_every_prefix_equals_encoding_it(tokenizer_path):
    vocabulary = load_vocabulary(tokenizer_path)
    for text in texts(150, 2):
        counts = np.frombuffer(vocabulary.prefix_steps(text), "<i2").cumsum()
        for end in range(1, len(text) + 1):
            want = len(vocabulary.tokenizer.encode(text[:end], add_special_tokens=False).ids)
            assert counts[len(text[:end].encode()) - 1] == want, (text, end)


def test_counts_and_longest_fit(spark, tokenizer_path):
    rows = [(1, None, 9), (2, "", 9), (3, "one two three four five six", 9), (3, "one two three four five six", 9), (4, "é" * 40, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(prefix_token_counts(docs, tokenizer_path, budgets=(3,)).collect())
    encode = load_vocabulary(tokenizer_path).tokenizer.encode
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in found] == [
        (i, len((t or "").encode()), len(encode(t or "").ids)) for i, t, _ in rows]
    assert [r.fit_3 for r in found[:4]] == [0, 0, len("one two three"), len("one two three")]
    fit = found[4].fit_3
    assert fit % 2 == 0 and len(encode("é" * (fit // 2)).ids) <= 3 < len(encode("é" * (fit // 2 + 1)).ids)
    assert prefix_token_counts(docs.limit(0), tokenizer_path).count() == 0


def test_token_files_round_trip(spark, tokenizer_path, tmp_path):
    rows = [(5, "five words are in here"), (2, None), (9, "x" * 30_000), (7, ""), (1, "<|endoftext|> inside")]
    path = f"{tmp_path}/ids"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_path)
    start, encode = 0, load_vocabulary(tokenizer_path).tokenizer.encode
    sums = {r.doc_id: r for r in token_checksums(read_token_files(spark, path)).collect()}
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*encode(dict(rows)[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id].ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_token_files_keep_the_order_of_the_mix(spark, tokenizer_path):
    # One long document and a small source, which is repeated many times.
    rows = [(0, "word " * 4_000, "large")] + [(i, f"word {i}", "small") for i in range(1, 21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.source_mixing(spark, docs, "")
    written = corpus_pipeline.token_output(spark, mixed, "").orderBy("start").collect()
    ids = [r.doc_id for r in written]
    assert len(ids) == mixed.count() > 1_000 and sum(a == b for a, b in zip(ids, ids[1:])) < len(ids) / 5
    assert ids == [r.doc_id for r in mixed.orderBy(mixed_order()).collect()]
