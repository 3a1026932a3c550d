"""Similar names are found exactly, and without comparing all that share a common part."""

from __future__ import annotations

import random

import pytest

from caremart.operators.similarity import similar_texts
from caremart.plans.models import best_matches, candidate_pairs, labelled_name_pairs, matcher_pipeline


def _groups(text: str) -> set[str]:
    padded = f"  {text}  "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def _alike(a: str, b: str) -> float:
    return len(_groups(a) & _groups(b)) / len(_groups(a) | _groups(b))


def _names(seed: int, n: int) -> list[str]:
    """Made-up names of few syllables, some with one letter changed."""
    draw = random.Random(seed)
    names = ["".join(draw.choices(["an", "bo", "ri", "ø", "lu", " ", "sen"], k=draw.randint(1, 6))) for _ in range(n)]
    return names + [x[:-1] + "x" for x in names[::3] if x]


@pytest.mark.parametrize("least", [0.3, 0.5, 0.6, 1.0])
def test_equals_comparing_all(spark, least):
    left = _names(1, 60) + ["", "a", "a", "long " * 2000]
    right = _names(2, 60) + ["", "a", "long " * 2001] + left[:5]
    got = similar_texts(
        spark.createDataFrame([(x,) for x in [*left, None]], "name string"),
        spark.createDataFrame([(x,) for x in [*right, *right, None]], "known string"), "name", "known", least,
    ).collect()
    want = {(a, b) for a in set(left) for b in set(right) if _alike(a, b) >= least - 1e-9}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_texts(spark):
    none, some = spark.createDataFrame([], "a string"), spark.createDataFrame([("ana",)], "b string")
    assert similar_texts(none, some, "a", "b", 0.5).count() == 0
    assert similar_texts(some, none, "b", "a", 0.5).count() == 0


def test_pairs_grow_with_the_names(spark):
    """All names share the made-up first name; last names are random letters."""
    draw = random.Random(3)
    names = ["ana " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(2000)]
    counts = []
    for n in (500, 2000):
        staff = spark.createDataFrame(list(enumerate(names[:n])), "staff_id bigint, key string")
        counts.append(candidate_pairs(staff.select("key"), staff).count())
    assert counts == [500, 2000]


def test_misspelt_names_find_their_counsellors(spark):
    """Learned from eight counsellors' names with a doubled last letter, asked for those of four others."""
    # Counsellors below are made up for the test.
    names = ["calloway jean", "calloway joan", "orla tamsin", "dov varga", "birte quarry", "gus pascoe", "hana nadeau", "hana nadel",
             "farrow wren", "ibarra luz", "joss ulloa", "mara zabala"]
    staff = spark.createDataFrame(list(enumerate(names)), "staff_id bigint, key string")
    seen = [(i, n) for i, n in enumerate(names)] + [(i, n + n[-1]) for i, n in enumerate(names[:8])]
    model = matcher_pipeline().fit(labelled_name_pairs(spark.createDataFrame(seen, "staff_id bigint, pricouns string"), staff))
    asked = spark.createDataFrame([(n + n[-1],) for n in names[8:]] + [("someone else",)], "key string")
    found = {r["key"]: r["staff_id"] for r in best_matches(model, asked, staff).collect()}
    assert found == {n + n[-1]: i for i, n in enumerate(names) if i >= 8}
