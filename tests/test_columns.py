"""Scalar expressions: boolean coercion, time rendering and parsing, names, keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from caremart.functions.columns import (
    coerce_boolean,
    concat_key,
    normalize_name,
    parse_text_timestamp,
    render_timestamp_text,
    text_to_boolean,
)


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("text,want", [
    ("YES", True), ("on", True), ("t", True), ("1", True), ("off", False), ("N", False), ("0", False),
    (None, None), ("maybe", None), (" yes", None),
])
def test_text_to_boolean(spark, text, want):
    assert _one(spark, text_to_boolean("x"), text) is want


def test_strict_boolean_fails_on_unknown_text(spark):
    df = spark.createDataFrame([("maybe",)], "x string").select(coerce_boolean("x").alias("y"))
    with pytest.raises(Exception):
        df.collect()


def test_numeric_flags(spark):
    df = spark.createDataFrame([(2,), (0,), (None,)], "x int")
    got = [r["y"] for r in df.select(coerce_boolean("x", T.IntegerType()).alias("y")).collect()]
    assert got == [True, False, None]


def test_render_truncates_to_milliseconds(spark):
    v = dt.datetime(2024, 1, 2, 15, 0, 0, 123956)
    assert _one(spark, render_timestamp_text("x"), v, "x timestamp_ntz") == "2024-01-02 15:00:00.123"


@pytest.mark.parametrize("text,want", [
    ("2024-01-01 10:00:00-07:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-05-20 00:02:17+00:00", dt.datetime(2024, 5, 20, 0, 2, 17)),
    ("2024-01-19T01:42:30.900", dt.datetime(2024, 1, 19, 1, 42, 30, 900000)),
    ("2023-12-13", dt.datetime(2023, 12, 13)),
    ("1704067200", dt.datetime(2024, 1, 1)),
    ("01/31/2024", dt.datetime(2024, 1, 31)),
    ("02/30/2024", None),
    ("junk", None), ("", None), ("N/A", None), (" 2023-12-13", None), ("2024", dt.datetime(1970, 1, 1, 0, 33, 44)),
    (None, None),
])
def test_parse_text_timestamp(spark, text, want):
    assert _one(spark, parse_text_timestamp("x"), text) == want


def test_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        assert _one(spark, parse_text_timestamp("x"), "1704067200") == dt.datetime(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name,want", [
    ("Mary-Jo   O'Neil, LCSW", "maryjo oneil lcsw"),
    ("José Á.", "josé á"),
    ("...", ""),
    ("\tAnn\t\tLee ", "ann lee"),
    (None, None),
])
def test_normalize_name(spark, name, want):
    assert _one(spark, normalize_name("x"), name) == want


def test_normalize_name_is_idempotent(spark):
    df = spark.createDataFrame([("Zoë  D'Arcy-Smith, PhD",), ("ŁUCJA MARLOW",)], "x string")
    once = df.select(normalize_name("x").alias("x"))
    twice = once.select(normalize_name("x").alias("x"))
    assert once.collect() == twice.collect()


def test_concat_key_null_part(spark):
    df = spark.createDataFrame([("s", "a"), (None, "a")], "a string, b string")
    assert [r["k"] for r in df.select(concat_key("a", "b").alias("k")).collect()] == ["S.A", None]
