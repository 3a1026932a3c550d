"""Inventory reconciliation, freshness grading and contract conformance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from caremart.operators.quality import check_freshness, conform_contract, enforce_contract
from caremart.operators.reconcile import exempt_keys, reconcile_inventory


def test_reconcile(spark):
    live = spark.createDataFrame(
        [("s", "a", "view"), ("s", "b", "view"), ("s", "c", "view"), ("s", "d", "view"), ("t", "e", "view")],
        "schema_name string, name string, kind string",
    )
    expected = spark.createDataFrame([("S", "A")], "schema_name string, name string")
    allow = spark.createDataFrame([("s", "c"), (None, "d")], "schema_name string, object_name string")
    keys = exempt_keys(spark, ["s.b"], allow)
    assert sorted(r["key"] for r in keys.collect() if r["key"]) == ["S.B", "S.C"]
    out = reconcile_inventory(live, expected, keys, ["S"], ["VIEW"])
    assert [tuple(r) for r in out.collect()] == [("S", "D", "VIEW")]
    by_suffix = reconcile_inventory(live, expected, keys, None, ["VIEW"], ["x"])
    assert by_suffix.count() == 0


@pytest.mark.parametrize("hours,status", [(48, "pass"), (49, "warn"), (72, "warn"), (73, "error")])
def test_freshness_limits(spark, hours, status):
    as_of = dt.datetime(2024, 1, 10)
    newest = (as_of - dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    df = spark.createDataFrame([(newest,), ("junk",)], "u string")
    r = check_freshness(df, "u", as_of).first()
    assert (r["age_seconds"], r["status"]) == (hours * 3600, status)


def test_freshness_without_any_time_is_an_error(spark):
    df = spark.createDataFrame([("junk",), (None,)], "u string")
    r = check_freshness(df, "u", dt.datetime(2024, 1, 1)).first()
    assert (r["max_loaded_at"], r["status"]) == (None, "error")


CONTRACT = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType())])


def test_conform_flags_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("1", "2"), ("x", None), (None, "y")], "a string, b string")
    got = [(r["a"], r["b"], list(r["failed_columns"])) for r in conform_contract(df, CONTRACT).collect()]
    assert got == [(1, 2, []), (None, None, ["a"]), (None, None, ["b"])]


def test_contract_rejects_missing_or_extra_columns(spark):
    with pytest.raises(ValueError):
        conform_contract(spark.createDataFrame([(1,)], "a bigint"), CONTRACT)
    with pytest.raises(ValueError):
        enforce_contract(spark.createDataFrame([(1, 2, 3)], "a bigint, b int, c int"), CONTRACT)
