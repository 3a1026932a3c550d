"""Frequent-item summaries: estimates never exceed the truth, miss it by at
most n/(k+1), and keep every item above that share, also when pruning kicks in."""

from __future__ import annotations

import random
from collections import Counter

from caremart.operators.sketches import frequent_items


def test_frequent_items_bounds(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        r = rng.random()
        item = "A" if r < 0.30 else "B" if r < 0.51 else f"u{rng.randint(0, 5000)}"
        rows.append((1, item))
    rows += [(2, rng.choice(["x", "y", "z"])) for _ in range(300)]
    rows += [(None, "n")] * 7 + [(3, None)] * 5
    df = spark.createDataFrame(rows, "g bigint, item string").repartition(8)
    k = 10
    got = {(r["g"], r["item"]): r["n"] for r in frequent_items(df, "g", "item", k).collect()}
    truth = Counter((g, it) for g, it in rows if it is not None)
    totals = Counter(g for g, it in rows if it is not None)
    assert sum(1 for (g, _) in got if g == 1) <= k
    for (g, it), n in got.items():
        assert truth[(g, it)] - totals[g] / (k + 1) <= n <= truth[(g, it)]
    for (g, it), n in truth.items():
        if n > totals[g] / (k + 1):
            assert (g, it) in got
    assert got[(None, "n")] == 7
    assert not any(g == 3 for g, _ in got)
