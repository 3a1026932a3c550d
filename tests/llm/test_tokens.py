"""Tokens: equal to the tokenizers library, whole in files and in packed sequences."""

from __future__ import annotations

import hashlib
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caremart.llm import bpe, packing, token_files


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(vocabulary, library):
    random.seed(5)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", " ", "a", "é", "1", "²", "!", "<|endoftext|>", "<|", "漢", "😀", "the", "x" * 60]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(5000)] + [None, "ab" * 3000, "a" * 999]
    ids, bounds = bpe.TextEncoder(bpe.Vocabulary(vocabulary))(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == _ids(library, text), text


def test_round_trip(spark, odd_docs, no_docs, vocabulary, library):
    got = Counter(map(tuple, bpe.encode_and_decode(odd_docs, vocabulary).collect()))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for row in odd_docs.collect():
        ids = _ids(library, row.text)
        expected[(row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text or ""))] += 1
    assert got == expected
    assert bpe.encode_and_decode(no_docs, vocabulary).count() == 0


def test_token_files(spark, odd_docs, no_docs, vocabulary, library):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(spark, odd_docs, vocabulary, path)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda k: (k is not None, k))
    start, texts = 0, {r.doc_id: r.text for r in odd_docs.collect()}
    for r in got:
        ids = [*_ids(library, texts[r.doc_id]), 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(spark, no_docs, vocabulary, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    for limit in (4, 5, 16):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and sum(2.0 ** -lengths) == 1
    assert (counts * token_files.code_lengths(counts, 16)).sum() == sum([2, 4, 7, 12, 20, 33, 54, 88, 143])  # the weights of a Huffman tree's inner nodes


def test_packing_holds_every_token_once(spark, odd_docs, no_docs, vocabulary, library):
    rows = packing.pack_documents(spark, odd_docs, vocabulary, length=64).collect()
    texts = {r.doc_id: [*_ids(library, r.text), 1] for r in odd_docs.collect()}
    assert sum(r.length for r in rows) == sum(len(_ids(library, r.text)) + 1 for r in odd_docs.collect())
    for r in rows:
        piece = np.array(texts[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(texts[r.doc_id])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert total <= 64 and total & total - 1 == 0
    assert packing.pack_documents(spark, no_docs, vocabulary).count() == 0


def test_packing_ends_a_partition_with_a_short_slice(spark, vocabulary, library):
    """The last slice may hold fewer ids than the open sequence already does."""
    size = len(_ids(library, "word")) + 1
    docs = spark.createDataFrame([(k, "word") for k in range(50 // size)], "doc_id long, text string")
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = packing.pack_documents(spark, docs, vocabulary, length=64).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert sorted(sizes.values()) == [2, 16, 32]


def test_the_curve_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_keys(cells, 3))]
    assert set(np.abs(np.diff(path, axis=0)).sum(1)) == {1}
