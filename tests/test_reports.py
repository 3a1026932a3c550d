"""Hand-worked cases for the history replay, text times, late audits, components and masking."""

from __future__ import annotations

import datetime as dt
import hmac
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caremart import jobs
from caremart.functions.columns import parse_text_timestamp, render_timestamp_text
from caremart.operators.graph import connected_components
from caremart.plans import presence as pres
from caremart.plans.admissions import masked_admissions, masking_keys, stage_admissions
from caremart.sources.tables import read_raw
from caremart.streaming import jobs as streams
from compare import spark_rows


def test_replay_in_two_parts_equals_the_whole(spark, sf001):
    times = [dt.datetime(2023, 10, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 7, 1)]
    whole = jobs.staff_history_replay(spark, sf001, times, tempfile.mkdtemp(prefix="replay-"))
    parts = tempfile.mkdtemp(prefix="replay-")
    jobs.staff_history_replay(spark, sf001, times[:2], parts)
    assert spark_rows(jobs.staff_history_replay(spark, sf001, times[2:], parts)) == spark_rows(whole)


def test_late_audits_count_in_any_file_order(spark, sf001):
    audits = spark.read.parquet(os.path.join(sf001, "staff_presence.parquet"))
    inbox, root = tempfile.mkdtemp(prefix="presence-"), tempfile.mkdtemp(prefix="late-")
    for year in (2025, 2024, 2023):  # newest first
        audits.filter(F.year("recorded_at") == year).coalesce(1).write.mode("append").parquet(inbox)
        streams.run_late_arrivals_stream(spark, inbox, f"{root}/checkpoint", f"{root}/late", files_per_batch=1)
    got = streams.run_late_arrivals_stream(spark, inbox, f"{root}/checkpoint", f"{root}/late")
    assert spark_rows(got) == spark_rows(pres.late_arrivals(pres.distinct_audits(spark.read.parquet(inbox))))


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(500).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("mail"))
    assert {r.component for r in connected_components(spark, edges, "id", "mail").collect()} == {0}


def test_text_times(spark):
    texts = ["1700000000", "0001700000000", "1700000000000", "99999999999999999999", "2024-01-02\n", "01/02/2024"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text_timestamp("t").cast("string")).collect()]
    assert got[0] == got[1] == "2023-11-14 22:13:20" and got[2] is not None
    assert got[3:] == [None, None, "2024-01-02 00:00:00"]


def test_times_render_alike_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        skipped = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.0459' AS t").select(render_timestamp_text("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert skipped == "2024-03-10 02:30:00.045"


def test_an_extra_user_column_fails_the_contract(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="users-")
    read_raw(spark, sf0001, "users").withColumn("extra_table_users", F.lit(1)).write.parquet(f"{folder}/table_users.parquet")
    with pytest.raises(ValueError, match="extra_table_users"):
        jobs.conform_contract_users(spark, folder)


def test_patient_keys_are_keyed_digests(spark, sf0001):
    admissions = stage_admissions(read_raw(spark, sf0001, "admissions"))
    number = {r.id: r.mrn for r in admissions.collect()}
    masked = masked_admissions(admissions, masking_keys(spark, "a made-up secret"))
    plan = masked._jdf.queryExecution().toString()
    for pad in (0x36, 0x5C):
        key = bytes(b ^ pad for b in b"a made-up secret")
        assert key.hex().upper() not in plan.upper() and key.decode("latin-1") not in plan
    assert "a made-up secret" not in plan
    for r in masked.collect():
        expected = number[r.id] and hmac.new(b"a made-up secret", number[r.id].encode(), "sha256").hexdigest()
        assert r.patient_key == expected


def _table(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


def test_cleanup_takes_the_most_frequent_database_and_package(spark):
    folder = tempfile.mkdtemp(prefix="cleanup-")
    live = [("MAIN", "a_marts", "KEEP", "view"), ("MAIN", "a_marts", "old", "view"), ("SIDE", "a_marts", "other", "VIEW")]
    _table(spark, folder, "warehouse_objects", live, "database_name string, schema_name string, name string, kind string")
    nodes = [("MAIN", "A_MARTS", "keep", None, "model", "own"), ("MAIN", "A_MARTS", "x", "old", "analysis", "own"),
             ("MAIN", "A_MARTS", "old", None, "snapshot", "installed")]
    _table(spark, folder, "manifest_nodes", nodes, "database_name string, schema_name string, name string, alias string, resource_type string, package_name string")
    _table(spark, folder, "cleanup_allowlist", [], "schema_name string, object_name string")
    assert spark_rows(jobs.dev_cleanup_report(spark, folder)) == [("A_MARTS", "OLD", "VIEW")]


def test_each_rejected_flag_text_is_one_violating_value(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="flags-")
    for name in ("table_admissions", "table_stafflocations", "staff_history"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    users = read_raw(spark, sf0001, "users").withColumn("isactive_table_users", F.lit("maybe"))
    users.write.parquet(f"{folder}/table_users.parquet")
    report = jobs.source_test_suite(spark, folder).filter("check = 'accepted_values' AND failures > 0")
    assert spark_rows(report.select("model", "failures", "status")) == [("staff_valid", 1, "error"), ("users_current", 1, "error")]


def test_published_names_outlive_their_session(spark, sf0001):
    built = {name: getattr(jobs, name)(spark, sf0001).count() for name in ("admissions_enriched", "dim_staff")}
    other = spark.newSession()
    assert {name: other.table(name).count() for name in built} == built
