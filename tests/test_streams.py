"""Streaming jobs equal their batch forms after all rows have arrived, in
several micro-batches and across a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caremart.plans import admissions as adm
from caremart.plans import presence as pres
from caremart.sources.tables import read_raw
from caremart.streaming import jobs as sj
from compare import spark_rows


def _split(src: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Cut a Parquet table into row-ordered part files in a new folder; the
    files are moved into the stream folder one group at a time."""
    t = pq.read_table(src)
    if sort_by:
        t = t.sort_by(sort_by)
    staging = tempfile.mkdtemp(prefix="parts-")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _arrive(paths, folder):
    for p in paths:
        shutil.copy(p, folder)


def test_admissions_fact_stream_matches_batch(spark, sf001):
    inbox_a, inbox_c = tempfile.mkdtemp(prefix="adm-"), tempfile.mkdtemp(prefix="cen-")
    a_parts = _split(os.path.join(sf001, "table_admissions.parquet"), 4)
    c_parts = _split(os.path.join(sf001, "table_census.parquet"), 4)
    work = tempfile.mkdtemp(prefix="stream-")
    locs = adm.stage_locations(read_raw(spark, sf001, "locations"))
    # census first arrives partly before its admissions, the rest after
    _arrive(a_parts[:2], inbox_a)
    _arrive(c_parts[:1], inbox_c)
    sj.run_admissions_fact_stream(spark, inbox_a, inbox_c, locs, f"{work}/ck", f"{work}/out", files_per_batch=1)
    _arrive(a_parts[2:], inbox_a)
    _arrive(c_parts[1:], inbox_c)
    got = sj.run_admissions_fact_stream(spark, inbox_a, inbox_c, locs, f"{work}/ck", f"{work}/out", files_per_batch=1)
    batch = adm.admissions_fact(
        adm.stage_admissions(spark.read.parquet(inbox_a)), locs, adm.stage_census(spark.read.parquet(inbox_c))
    )
    assert spark_rows(got) == spark_rows(batch)


def test_presence_streams_match_batch(spark, sf001):
    src = os.path.join(sf001, "staff_presence.parquet")
    parts = _split(src, 5, "recorded_at")
    inbox = tempfile.mkdtemp(prefix="presence-")
    work = tempfile.mkdtemp(prefix="stream-")
    locs = adm.stage_locations(read_raw(spark, sf001, "locations"))
    _arrive(parts[:2], inbox)
    sj.run_presence_hours_stream(spark, inbox, locs, f"{work}/ck1", f"{work}/hours", files_per_batch=1)
    sj.run_late_arrivals_stream(spark, inbox, f"{work}/ck2", f"{work}/late", files_per_batch=1)
    _arrive(parts[2:], inbox)
    hours = sj.run_presence_hours_stream(spark, inbox, locs, f"{work}/ck1", f"{work}/hours", files_per_batch=1)
    late = sj.run_late_arrivals_stream(spark, inbox, f"{work}/ck2", f"{work}/late", files_per_batch=1)

    presence = spark.read.parquet(src)
    want_hours = pres.presence_hours(spark, presence, locs).groupBy("staff_id", "day").agg(F.count(F.lit(1)).alias("hours"))
    assert spark_rows(hours) == spark_rows(want_hours)
    want_late = pres.late_arrivals(pres.distinct_audits(presence))
    assert spark_rows(late) == spark_rows(want_late)


def test_late_rows_replace_and_fill(spark):
    from rawdata import admissions, census, locations

    # Patients, plans and counsellors below are made up for the test.
    inbox_a, inbox_c = tempfile.mkdtemp(prefix="adm-"), tempfile.mkdtemp(prefix="cen-")
    work = tempfile.mkdtemp(prefix="stream-")
    locs = adm.stage_locations(locations(spark, [(1, "North", "America/Denver"), (2, "South", "America/Chicago")]))

    def drop(df, folder, name):
        df.toPandas().to_parquet(os.path.join(folder, name), index=False, coerce_timestamps="us")

    def run():
        return sj.run_admissions_fact_stream(spark, inbox_a, inbox_c, locs, f"{work}/ck", f"{work}/out")

    drop(admissions(spark, [(1, 100, "Ana", "Reyes", "2024-01-10", "Completed", 0, 1)]), inbox_a, "a1.parquet")
    drop(census(spark, [(999, "2024-01-01", "PlanZ", "Zed")]), inbox_c, "c1.parquet")
    first = {r["episode_id"]: r for r in run().collect()}
    assert first[100]["location_name"] == "North" and first[100]["payor"] is None

    drop(admissions(spark, [(2, 100, "Ana", "Reyes", "2024-02-10", "Completed", 0, 2)]), inbox_a, "a2.parquet")
    drop(census(spark, [(100, "2024-02-09", "PlanB", "Roy")]), inbox_c, "c2.parquet")
    second = {r["episode_id"]: r for r in run().collect()}
    assert str(second[100]["datedischarge"]) == "2024-02-10" and second[100]["location_name"] == "South"
    assert (second[100]["payor"], second[100]["pricouns"]) == ("PlanB", "Roy")
