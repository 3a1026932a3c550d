"""Reports against rows worked out by hand.  Every person, facility and value is made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caremart import jobs
from caremart.functions.columns import wall_clock
from caremart.operators import quality
from caremart.plans import census as cen
from caremart.plans import release
from caremart.plans import presence as pres
from caremart.plans import staff_archive as archive
from caremart.streaming import jobs as streams
from compare import rows_of, spark_rows
from rawdata import d, ts

HISTORY = "staff_id long, title string, valid_from timestamp_ntz, valid_to timestamp_ntz"
CENSUS = "table_census_precog_key string, precog_delta_version long, episode_id long, datedoc date, payor string, billedamount double, updated_at timestamp_ntz, location_id long, pgmname string, staff_id long"
AUDITS = "audit_id long, staff_id long, facility_id long, ts timestamp_ntz, is_clean boolean"


def _day(k):
    return ts(f"2024-01-{k:02d} 00:00:00")


@pytest.fixture(scope="module")
def stored(spark):
    """Runs on days 10, 20 and 30.  The run of day 20 lacks staff member 2; the log corrects 1 and opens 3."""
    runs = [(_day(10), 1, "old", _day(1), None), (_day(10), 2, "two", _day(1), None), (_day(20), 1, "old", _day(1), None),
            (_day(30), 1, "new", _day(1), None), (_day(30), 2, "two", _day(1), None)]
    log = [(_day(25), 1, "new", _day(1), None), (_day(25), 1, "new", _day(1), None), (_day(30), 2, "log wins", _day(1), None), (_day(5), 3, "early", _day(2), None)]
    return spark.createDataFrame(runs, f"run_ts timestamp_ntz, {HISTORY}"), spark.createDataFrame(log, f"written_at timestamp_ntz, {HISTORY}")


def test_compaction_keeps_the_last_write_and_survives_retention(spark, stored):
    runs, log = stored
    snapshot = archive.compacted_history(runs, log)
    expected = [(_day(30), 1, "new", _day(1), None), (_day(30), 2, "log wins", _day(1), None), (_day(30), 3, "early", _day(2), None)]
    assert spark_rows(snapshot) == rows_of(expected)
    removable = archive.removable_runs(runs, keep_days=9)
    assert spark_rows(removable) == rows_of([(_day(10),), (_day(20),)])
    assert archive.removable_runs(runs, keep_days=20).count() == 0  # exactly 20 days is not more
    kept = runs.join(removable, "run_ts", "left_anti").unionByName(snapshot)
    assert spark_rows(archive.compacted_history(kept, log)) == rows_of(expected)


def test_history_as_known(spark, stored):
    found = archive.history_as_known(spark, *stored).select("staff_id", "title", "known_from", "known_to")
    assert spark_rows(found) == rows_of([
        (1, "old", _day(10), _day(25)), (1, "new", _day(25), None), (2, "two", _day(10), _day(20)), (2, "log wins", _day(30), None), (3, "early", _day(5), _day(10)),
    ])


def test_known_rows_at_a_run_are_that_run(spark, sf0001):
    runs = spark.read.parquet(f"{sf0001}/staff_history_runs.parquet")
    known = jobs.staff_history_as_known(spark, sf0001)
    logged = {r[0] for r in spark.read.parquet(f"{sf0001}/staff_history_log.parquet").select("written_at").collect()}
    for (at,) in runs.select("run_ts").distinct().collect():
        if at not in logged:
            then = known.filter((F.col("known_from") <= wall_clock(at)) & F.coalesce(F.col("known_to") > wall_clock(at), F.lit(True)))
            assert spark_rows(then.drop("known_from", "known_to")) == spark_rows(runs.filter(F.col("run_ts") == wall_clock(at)).drop("run_ts"))


def test_archive_without_rows(spark, stored):
    runs, log = (t.limit(0) for t in stored)
    assert archive.compacted_history(runs, log).count() == archive.history_as_known(spark, runs, log).count() == 0


def _census(spark, rows):
    """rows: (key, version, episode, day of January, payor, billed, day of update)."""
    return spark.createDataFrame([(k, v, e, x and _day(x).date(), p, b, _day(u), 7, "IOP", 5) for k, v, e, x, p, b, u in rows], CENSUS)


def test_length_of_stay_counts_open_stays_as_at_risk(spark):
    # Stays of 2, 4 and 4 days, and one open that was last seen on day 3: 3/4, then 0 of 2.
    census = _census(spark, [(f"{e}-{k}", 1, e, k, "A", 1.0, 1) for e in (1, 2, 3, 4) for k in (1, 3)])
    admissions = spark.createDataFrame([(1, d("2024-01-02")), (2, d("2024-01-04")), (3, d("2024-01-04")), (3, d("2024-01-03")), (4, None), (4, d("2024-01-02"))], "episode_id long, datedischarge date")
    assert spark_rows(cen.length_of_stay_curve(admissions, census)) == rows_of([("IOP", 2, 4, 1, 0.75), ("IOP", 4, 2, 2, 0.0)])


def test_restatement_names_each_reason(spark):
    census = _census(spark, [
        ("same", 1, 1, 1, "A", 10.0, 1), ("more", 1, 1, 1, "A", 10.0, 1), ("more", 2, 1, 1, "A", 12.5, 9),
        ("moved", 1, 1, 1, "A", 5.0, 1), ("moved", 2, 1, 1, "B", 6.0, 9), ("new", 1, 1, 2, None, None, 9), ("undated", 1, 1, None, "A", 3.0, 9),
    ])
    assert spark_rows(cen.billing_restatement(census, _day(5))) == rows_of([
        ("A", d("2024-01-01"), 25.0, 0.0, 0.0, 5.0, 2.5, 22.5), ("B", d("2024-01-01"), 0.0, 0.0, 6.0, 0.0, 0.0, 6.0), (None, d("2024-01-01"), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ])


def test_payers_and_billing_after_discharge(spark):
    current = cen.current_census(_census(spark, [
        ("a", 1, 1, 1, "Gone", 1.0, 1), ("a", 2, 1, 1, None, 1.0, 2), ("b", 1, 1, 1, "B", 1.0, 1), ("c", 1, 1, 1, "C", 1.0, 2), ("d", 1, 1, 5, None, None, 1), ("e", 1, 1, 6, "B", 4.0, 1), ("f", 1, None, 6, "B", 4.0, 1),
    ]))
    assert spark_rows(cen.payor_timeline(current)) == rows_of([(1, d("2024-01-01"), "C"), (1, d("2024-01-05"), None), (1, d("2024-01-06"), "B")])
    kept = ("Ann", "Lee", "Completed", None)
    rows = [(1, d("2024-01-03"), *kept), (1, d("2024-01-09"), "Ann", "Test", "Completed", None), (2, None, *kept)]
    admissions = spark.createDataFrame(rows, "episode_id long, datedischarge date, fname string, lname string, dctype string, eie int")
    assert spark_rows(cen.census_after_discharge(admissions, current)) == rows_of([(1, d("2024-01-03"), d("2024-01-06"), 2, 4.0)])


def _hours(*moments):
    return [(k, 5, 7, ts(t), clean) for k, (t, clean) in enumerate(moments)]


@pytest.fixture(scope="module")
def place(spark):
    return spark.createDataFrame([(7, "Main", "America/New_York"), (8, "Nowhere", "no zone")], "id long, name string, tz string")


def test_presence_reports_use_local_time(spark, place):
    # 13:00 and 23:00 UTC are 08:00 and 18:00 in New York in January; 03:00 UTC is 22:00 of the day before.
    audits = spark.createDataFrame(
        _hours(("2024-01-02 13:00:00", True), ("2024-01-02 13:30:00", None), ("2024-01-02 23:00:00", True), ("2024-01-03 03:00:00", True)) + [(0, 5, 7, ts("2024-01-02 13:00:00"), True), (9, 5, 8, ts("2024-01-02 13:00:00"), True)], AUDITS)
    day = d("2024-01-02")
    assert spark_rows(pres.presence_hourly(spark, audits, place)) == rows_of([(5, 7, day, 8, 2, 1), (5, 7, day, 18, 1, 1), (5, 7, day, 22, 1, 1)])
    census = _census(spark, [("a", 1, 1, 2, "A", 1.0, 1), ("b", 1, 2, 2, "A", 1.0, 1), ("c", 1, 1, 4, "A", 1.0, 1)])
    coverage = pres.facility_coverage(spark, census, audits, place)
    assert spark_rows(coverage) == rows_of([(7, day, "Main", 2, 1, 2.0), (7, d("2024-01-04"), "Main", 1, 0, None)])
    history = spark.createDataFrame([(5, "Eve", "Nurse", 7, _day(1), None), (5, "Old", "Nurse", 7, ts("2023-01-01"), None), (6, "Gone", "Nurse", 7, _day(1), _day(2))], "staff_id long, name string, title string, primary_facility_id long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    card = pres.scorecard(history, census, pres.presence_hours(spark, audits, place))
    assert spark_rows(card) == rows_of([(5, d("2024-01-01"), "Eve", "Nurse", 7, 2, 3, 2, 2 / 23)])


def test_a_late_audit_joins_two_shifts(spark):
    inbox, root = tempfile.mkdtemp(prefix="audits-"), tempfile.mkdtemp(prefix="shifts-")

    def arrive(*rows):
        spark.createDataFrame(list(rows), AUDITS).coalesce(1).write.mode("append").parquet(inbox)
        found = streams.run_presence_shifts_stream(spark, inbox, f"{root}/checkpoint", f"{root}/days")
        return [(r.facility_id, r.shift_start, r.shift_end, r.audits) for r in found.orderBy("facility_id", "shift_start").collect()]

    evening, night, morning = ts("2024-01-01 22:00:00"), ts("2024-01-02 01:00:00"), ts("2024-01-02 04:00:00")
    assert arrive((1, 5, 7, evening, True), (2, 5, 7, morning, True), (3, 5, 7, night, False)) == [(7, evening, evening, 1), (7, morning, morning, 1)]
    later = arrive((4, 5, 7, night, True), (1, 5, 7, evening, True), (5, 5, None, night, True))
    assert later == [(None, night, night, 1), (7, evening, morning, 3)]
    exactly_four_hours = ts("2024-01-02 08:00:00")
    assert arrive((6, 5, 7, exactly_four_hours, True))[1:] == [(7, evening, morning, 3), (7, exactly_four_hours, exactly_four_hours, 1)]


def test_forecast_learns_the_week_and_ignores_the_future(spark):
    start, as_of = d("2024-01-01"), d("2024-12-29")
    patients = [(f"{k}-{n}", n, start + dt.timedelta(days=k)) for k in range(400) for n in range(9 if k > 363 else 2 if k % 7 < 5 else 0)]
    census = spark.createDataFrame([(e, 7, x) for e, _, x in patients], "episode_id string, location_id long, datedoc date")
    found = cen.occupancy_forecast(census, as_of).orderBy("day").collect()
    assert [r.day for r in found] == [as_of + dt.timedelta(days=k) for k in range(1, 29)]
    assert all(abs(r.expected_patients - (2 if r.day.weekday() < 5 else 0)) < 1e-6 for r in found)


@pytest.mark.parametrize("task_rows", [200_000, 60])
def test_release_groups_hold_enough_patients_and_cannot_be_cut(spark, sf0001, monkeypatch, task_rows):
    monkeypatch.setattr(release, "TASK_ROWS", task_rows)
    admissions = jobs._admissions(spark, sf0001)
    found, last = jobs.group_safe_admissions(spark, sf0001).collect(), dt.date.max
    groups = {(*map(tuple, r[:2]), r.discharged_from or last, r.discharged_to or last): r.patients for r in found}
    members = defaultdict(list)
    for r in admissions.collect():
        (own,) = [g for g in groups if r.program in g[0] and r.location_id in g[1] and g[2] <= (r.datedischarge or last) <= g[3]]
        members[own].append((r.mrn, (r.program is None, r.program or ""), (r.location_id is None, r.location_id or 0), r.datedischarge or last))
    assert len(found) == sum(map(len, members.values())) == admissions.count()
    for own, rows in members.items():
        assert groups[own] == len({r[0] for r in rows} - {None}) >= 10
        for trait in (1, 2, 3):
            for at in {r[trait] for r in rows}:
                sides = [{r[0] for r in rows if (r[trait] <= at) == left} - {None} for left in (True, False)]
                assert min(map(len, sides)) < 10


def test_nothing_is_released_with_too_few_patients(spark):
    ddl = "program string, location_id long, datedischarge date, dctype string, mrn string"
    assert release.group_safe(spark, spark.createDataFrame([("IOP", 7, None, "x", f"m{k}") for k in range(9)] + [(None, None, None, None, None)], ddl)).count() == 0


def test_violations_by_hand(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (None, 7), (None, 7), (2, None), (3, 7)], "a long, b long")
    assert spark_rows(quality.check_unique(rows, "a")) == rows_of([(1, 2)])
    assert spark_rows(quality.check_unique_combination(rows, ["a", "b"])) == rows_of([(1, 7, 2), (None, 7, 2)])
    assert spark_rows(quality.check_relationship(rows, "a", spark.createDataFrame([(1,), (None,)], "id long"), "id")) == rows_of([(2, None), (3, 7)])


def test_published_census_serves_the_payer_reports(spark, sf0001):
    jobs.census_current(spark, sf0001)
    for report in (jobs.billed_by_payor_month, jobs.episode_payor_days, jobs.facility_coverage_by_day):
        assert spark_rows(report(spark, sf0001, published="census_current")) == spark_rows(report(spark, sf0001))
