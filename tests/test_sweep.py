"""Ordered scans over range partitions agree with plain per-key windows, also
when one key spans many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.operators.sweep import PID, next_value, previous_row, range_partitioned, running_max, running_sum
from compare import spark_rows


@pytest.fixture
def split_session(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _rows():
    rng = random.Random(5)
    rows = [("hot", i, rng.choice([None, rng.randint(0, 500)])) for i in range(3000)]
    rows += [(f"k{j}", i, rng.randint(0, 50)) for j in range(40) for i in range(rng.randint(1, 6))]
    return rows


def test_scans_match_windows(split_session):
    spark = split_session
    df = spark.createDataFrame(_rows(), "k string, t int, v int")
    parts = range_partitioned(spark, df, "k", ["t"], "sweep-test")
    assert parts.filter(F.col("k") == "hot").select(PID).distinct().count() > 1

    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t", "v",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("m"),
        F.lag(F.struct("v")).over(w).alias("p"),
        F.lead("t").over(w).alias("n"),
        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("s"),
    )
    got = running_max(parts, "k", ["t"], "v", "m")
    got = previous_row(got, "k", ["t"], ["v"], "p")
    got = next_value(got, "k", ["t"], "t", "n")
    got = running_sum(got, "k", ["t"], "v", "s").select("k", "t", "v", "m", "p", "n", "s")
    assert spark_rows(got) == spark_rows(want)


def test_patient_history_matches_pairwise_counts(split_session):
    import datetime as dt

    from caremart.plans.models import patient_history

    spark = split_session
    rng = random.Random(11)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(400):
        mrn = "hot" if i < 250 else f"m{rng.randint(0, 30)}"  # made-up record numbers
        start = base + dt.timedelta(days=rng.randint(0, 300))
        end = None if rng.random() < 0.2 else start + dt.timedelta(days=rng.randint(0, 20))
        rows.append((i, mrn, start, end, rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "episode_id bigint, mrn string, first_day date, datedischarge date, unplanned int")
    got = {r["episode_id"]: (r["prior_episodes"], r["prior_unplanned"]) for r in patient_history(df).collect()}
    for i, mrn, start, _, _ in rows:
        prior = [r for r in rows if r[1] == mrn and r[3] is not None and r[3] < start]
        assert got[i] == (len(prior), sum(r[4] for r in prior))
