"""Near-duplicates, repeated passages and vector search against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caremart.llm import repeats, shingle_join, vector_search


def _brute_components(rows, width, percent):
    sets, parent = [], {k: k for k, _ in rows}
    for _, text in rows:
        words = (text or "").lower().split()
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or whole)

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[high] = low
    return Counter((k, len(s), root(k)) for (k, _), s in zip(rows, sets, strict=True))


def test_components_equal_brute_force(spark):
    random.seed(2)
    base = [[f"t{random.randint(0, 60)}" for _ in range(random.randint(1, 80))] for _ in range(25)]
    rows = []
    for k in range(200):
        words = list(random.choice(base))
        for _ in range(random.randint(0, 4)):
            words[random.randrange(len(words))] = f"t{random.randint(0, 60)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((4, 85), (2, 60)):
        got = shingle_join.near_duplicates(spark, docs, width, percent)
        assert Counter(map(tuple, got.collect())) == _brute_components(rows, width, percent)


def test_tiles_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_DOCUMENTS", 3)
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 200)
    words = [f"w{k}" for k in range(100)]
    rows = [(k, " ".join([*words[:k], "x", *words[k + 1 :]])) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in shingle_join.near_duplicates(spark, docs).collect()} == {0}


def test_odd_documents(spark, odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(spark, odd_docs).collect()}
    assert found[1] == found[2] == (396, 1) and found[3][1] == 1
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[7] == (1, 6) and found[None][1] is None
    assert shingle_join.near_duplicates(spark, no_docs).count() == 0


def test_suffix_array_orders_any_bytes():
    random.seed(1)
    for _ in range(200):
        data = np.array(random.choices([0, 97, 98, 255], k=random.randint(1, 50)), np.uint8)
        wanted = np.array([random.random() < 0.6 for _ in data])
        expected = sorted(np.flatnonzero(wanted).tolist(), key=lambda i: data.tobytes()[i:])
        assert repeats.suffix_array(data, wanted, len(data) + 1).tolist() == expected


def test_repeats_equal_brute_force(spark, odd_docs, no_docs):
    length = 50
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = Counter()
    for k, text in rows:
        gone = {i + j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(length)}
        runs = sum(i - 1 not in gone for i in gone)
        expected[(k, bytes(c for i, c in enumerate(text) if i not in gone), len(text), len(gone), runs)] += 1
    got = repeats.remove_repeats(spark, odd_docs, length, ["doc_id"]).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == expected
    assert repeats.remove_repeats(spark, no_docs, length).count() == 0


def test_a_common_pick_is_counted_before_the_shuffle(spark):
    rows = [(k, 7, 1) for k in range(500)] + [(500, 8, 1), (501, 9, 2)]
    found = repeats.segments_with_copies(spark.createDataFrame(rows, "_k1 long, pick long, copies long"))
    assert sorted(map(tuple, found.collect())) == [*rows[:500], rows[501]]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Window" not in plan


def test_copies_of_a_text_bring_its_segments_once(spark):
    texts = spark.createDataFrame([(1, 2, "0123456789")] * 40 + [(3, 4, "abcdefghij")], "_k1 long, _k2 long, text string")
    segment = "struct<begin:long,windows:long,copies:long,pick:long,body:long,blocks:long>"
    wanted = spark.createDataFrame([(1, 2, [(2, 3, 40, 7, 8, 1)])], f"_k1 long, _k2 long, s array<{segment}>")
    assert [tuple(r) for r in repeats.segment_bodies(texts, wanted, 4).collect()] == [(7, 8, 40, 1, b"234567")]


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(200, 6)).round(1)
    vectors[50:90] = vectors[50]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_products(spark, table.union(table.limit(1)), F.col("vec_id") % 20 == 0, 5).collect()
    whole, expected = np.floor(vectors * 1024).astype(int), set()
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(200), -scores)) if k != q][:5]
        expected |= {(q, r + 1, k, scores[k]) for r, k in enumerate(best)}
    assert set(map(tuple, got)) == expected and len(got) == 50
