"""Alerts for open stays without census: raised once, ended by a new census day, kept across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caremart import jobs
from caremart.sources.tables import read_raw
from caremart.streaming.silence import run_silent_stays_stream, silent_stays_stream
from compare import spark_rows
from rawdata import admissions, census


def _folders() -> tuple[str, str, str]:
    return tempfile.mkdtemp(prefix="adm-"), tempfile.mkdtemp(prefix="cen-"), tempfile.mkdtemp(prefix="silence-")


def _drop(df, folder, name):
    pq.write_table(df.toArrow(), os.path.join(folder, name))


def _day(text):
    return dt.date.fromisoformat(text)


def test_alert_fires_once_and_ends(spark):
    # Patients and plans below are made up for the test.
    inbox_a, inbox_c, work = _folders()

    def run():
        rows = run_silent_stays_stream(spark, inbox_a, inbox_c, f"{work}/ck", f"{work}/out", files_per_batch=1).collect()
        return {r["episode_id"]: (r["last_census_day"], r["alert_day"]) for r in rows}

    def raised():
        log = spark.read.option("basePath", f"{work}/out").parquet(f"{work}/out/batch_id=*")
        return log.filter("alert_day IS NOT NULL").groupBy("episode_id", "alert_day").count().collect()

    _drop(admissions(spark, [
        (1, 100, "Ana", "Reyes", None, None, 0, 1), (2, 100, "Ana", "Reyes", None, None, 0, 1),
        (3, 200, "Bo", "Lind", "2024-02-01", "Completed", 0, 1), (4, 300, "Cy", "Moss", None, None, 0, 1),
        (5, None, "Di", "Nash", None, None, 0, 1),
    ]), inbox_a, "a1.parquet")
    _drop(census(spark, [(100, "2024-02-01", "P", "C"), (200, "2024-02-01", "P", "C"), (None, "2024-02-14", "P", "C"),
                         (400, "2024-02-14", "P", "C"), (100, None, "P", "C")]), inbox_c, "c1.parquet")
    # 300 never had a census day: it counts from its admission row, updated on 2024-01-01.
    assert run() == {300: (None, _day("2024-01-15"))}

    _drop(census(spark, [(400, "2024-02-15", "P", "C")]), inbox_c, "c2.parquet")
    silent = {100: (_day("2024-02-01"), _day("2024-02-15")), 300: (None, _day("2024-01-15"))}
    assert run() == silent

    _drop(census(spark, [(400, "2024-02-20", "P", "C"), (100, "2024-01-20", "P", "C")]), inbox_c, "c3.parquet")
    assert run() == silent and run() == silent
    assert {(r["episode_id"], r["count"]) for r in raised()} == {(100, 1), (300, 1)}

    _drop(census(spark, [(100, "2024-02-19", "P", "C")]), inbox_c, "c4.parquet")
    assert run() == {300: (None, _day("2024-01-15"))}
    _drop(census(spark, [(400, "2024-03-04", "P", "C")]), inbox_c, "c5.parquet")
    assert run()[100] == (_day("2024-02-19"), _day("2024-03-04"))


def test_alerts_equal_the_batch_report_on_the_last_day(spark, sf001):
    """Files come in no order of days; the discharge dates of every third episode are taken away."""
    base = tempfile.mkdtemp(prefix="extract-")
    discharged = F.when(F.col("episode_id_table_admissions") % 3 > 0, F.col("datedischarge_table_admissions"))
    admitted = read_raw(spark, sf001, "admissions").withColumn("datedischarge_table_admissions", discharged)
    admitted.write.parquet(f"{base}/table_admissions.parquet")
    read_raw(spark, sf001, "census").repartition(3).write.parquet(f"{base}/table_census.parquet")

    got = run_silent_stays_stream(spark, f"{base}/table_admissions.parquet", f"{base}/table_census.parquet",
                                  f"{base}/ck", f"{base}/out", files_per_batch=1)
    last = jobs.stg_census(spark, base).agg(F.max("datedoc")).first()[0]
    want = jobs.open_episodes_without_census(spark, base, last)
    # Stays without any census day count from their admission, which the report does not do.
    want = want.filter("last_census_day IS NOT NULL")
    assert want.count() > 100
    assert spark_rows(got.select("episode_id", "last_census_day").filter("last_census_day IS NOT NULL")) == spark_rows(want)


def test_no_rows_no_alerts(spark, sf001):
    base = tempfile.mkdtemp(prefix="extract-")
    for entity in ("admissions", "census"):
        read_raw(spark, sf001, entity).limit(0).write.parquet(f"{base}/table_{entity}.parquet")
    assert silent_stays_stream(spark, base).collect() == []
