"""Type-2 history: the four-run case through real writes, reruns, the
preconditions, and the as-of join."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caremart.operators.history import apply_changes, current_versions, open_history
from caremart.operators.joins import as_of_join
from compare import spark_rows

# Staff ids and titles in these tests are made up.
T1, T2, T3, T4 = (dt.datetime(2024, 1, d) for d in (1, 2, 3, 4))
SRC = "staff_id bigint, title string"


def _write(df, root, name):
    path = os.path.join(root, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_four_runs(spark):
    root = tempfile.mkdtemp(prefix="hist-")
    s1 = spark.createDataFrame([(1, "therapist"), (2, None)], SRC)
    h = _write(open_history(s1, T1), root, "h1")
    assert (h.count(), current_versions(h).count()) == (2, 2)
    h = _write(apply_changes(h, s1, "staff_id", ["title"], T2), root, "h2")
    assert (h.count(), current_versions(h).count()) == (2, 2)  # NULL equals NULL
    s3 = spark.createDataFrame([(1, "lead"), (2, "intern"), (3, "nurse")], SRC)
    h = _write(apply_changes(h, s3, "staff_id", ["title"], T3), root, "h3")
    assert (h.count(), current_versions(h).count()) == (5, 3)
    s4 = spark.createDataFrame([(1, "therapist"), (3, "nurse")], SRC)
    h = _write(apply_changes(h, s4, "staff_id", ["title"], T4), root, "h4")
    assert (h.count(), current_versions(h).count()) == (6, 3)
    opened = {r["staff_id"]: r["title"] for r in current_versions(h).collect()}
    assert opened == {1: "therapist", 2: "intern", 3: "nurse"}  # the absent 2 stays open
    # rerunning the same run changes nothing
    again = apply_changes(h, s4, "staff_id", ["title"], T4)
    assert spark_rows(again) == spark_rows(h)
    # one open version per key and no overlapping versions
    rows = sorted(h.collect(), key=lambda r: (r["staff_id"], r["valid_from"]))
    for a, b in zip(rows, rows[1:]):
        if a["staff_id"] == b["staff_id"]:
            assert a["valid_to"] == b["valid_from"]

    facts = spark.createDataFrame(
        [(1, dt.datetime(2023, 12, 31)), (1, T2), (1, T3)], "staff_id bigint, t timestamp_ntz"
    )
    got = {r["t"]: r["title"] for r in as_of_join(facts, h, "staff_id", F.col("t")).collect()}
    assert got == {dt.datetime(2023, 12, 31): None, T2: "therapist", T3: "lead"}


def test_rejects_repeated_source_keys(spark):
    s = spark.createDataFrame([(1, "a"), (1, "b")], SRC)
    h = open_history(spark.createDataFrame([(1, "a")], SRC), T1)
    with pytest.raises(Exception, match="unique"):
        apply_changes(h, s, "staff_id", ["title"], T2).collect()


def test_rejects_two_open_versions(spark):
    s = spark.createDataFrame([(1, "a")], SRC)
    h = open_history(spark.createDataFrame([(1, "a"), (1, "b")], SRC), T1)
    with pytest.raises(Exception, match="two open versions"):
        apply_changes(h, s, "staff_id", ["title"], T2).collect()


def test_rejects_run_before_open_version(spark):
    h = open_history(spark.createDataFrame([(1, "a")], SRC), T2)
    s = spark.createDataFrame([(1, "b")], SRC)
    with pytest.raises(Exception, match="later"):
        apply_changes(h, s, "staff_id", ["title"], T1).collect()


def test_run_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        h = open_history(spark.createDataFrame([(1, "a")], SRC), T1)
        assert h.first()["valid_from"] == T1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
