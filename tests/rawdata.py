"""Builders for small raw extracts with the loader's column naming.

Every person, facility and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ADMISSION_DDL = (
    "id bigint, episode_id bigint, mrn string, program string, fname string, lname string, datedischarge date, "
    "dctype string, dcreason string, location_id bigint, eie int, updated_at timestamp_ntz"
)


def suffixed(spark: SparkSession, entity: str, ddl: str, rows: list[tuple], keep: tuple[str, ...] = ()) -> DataFrame:
    df = spark.createDataFrame(rows, ddl)
    return df.select(*[df[c].alias(c if c in keep else f"{c}_table_{entity}") for c in df.columns])


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def admissions(spark, rows):
    """rows: (id, episode_id, fname, lname, datedischarge, dctype, eie, location_id)."""
    full = [
        (i, e, f"MRN{e}", "PHP", fn, ln, d(dd), t, "reason", loc, eie, ts("2024-01-01 00:00:00"))
        for (i, e, fn, ln, dd, t, eie, loc) in rows
    ]
    return suffixed(spark, "admissions", ADMISSION_DDL, full)


def locations(spark, rows):
    """rows: (id, name, tz)."""
    return suffixed(spark, "locations", "id bigint, name string, tz string", rows)


def census(spark, rows):
    """rows: (episode_id, datedoc, payor, pricouns)."""
    return suffixed(spark, "census", "episode_id bigint, datedoc date, payor string, pricouns string",
                    [(e, d(x), p, c) for (e, x, p, c) in rows])


def users(spark, rows):
    """rows: (id, name, isactive, updated_at)."""
    full = [(i, f"u{i}@example.org", n, "Therapist", "clinician", a, u) for (i, n, a, u) in rows]
    return suffixed(spark, "users", "id bigint, email string, name string, title string, role string, "
                    "isactive string, updated_at string", full)


def stafflocations(spark, rows):
    """rows: (id, staff_id, location_id, name, isprimary, isactive, updated_at, datedoc)."""
    return suffixed(spark, "stafflocations", "id bigint, staff_id bigint, location_id bigint, name string, "
                    "isprimary int, isactive int, updated_at string, datedoc string", rows)
