"""Hand-worked admissions cases: filter position, NULL ordering, name tests,
exact-case transfer, NULL episodes and the legacy flag rule."""

from __future__ import annotations


from caremart.plans import admissions as adm
from rawdata import admissions, census, locations

# Patients, names and plans below are made up for the tests.
ROWS = [
    (1, 100, "Ana", "Reyes", "2024-01-10", "Completed", 0, 1),
    (2, 100, "Ana", "Reyes", "2024-02-10", "Completed", 0, 2),
    (3, 101, "Bo", "Kim", "2024-01-05", "Completed", 0, 1),
    (4, 101, "Bo", "Kim", None, "Completed", 0, 1),
    (5, 102, "Cy", "Diaz", "2024-01-05", "Completed", 0, 1),
    (6, 102, "Cy", "Diaz", "2024-03-05", "Transfer", 0, 1),
    (7, 103, "Di", "Battesti", "2024-01-05", "Completed", 0, 1),
    (8, 104, None, "Fox", "2024-01-05", "Completed", 0, 1),
    (9, 105, "Gil", None, "2024-01-05", "Completed", 0, 1),
    (10, 106, "Hal", "Ito", "2024-01-05", None, 0, 1),
    (11, 107, "Ivy", "Jha", "2024-01-05", "Completed", None, 1),
    (12, 108, "Jo", "Kay", "2024-01-05", "Completed", 1, 1),
    (13, 109, "Kit", "Lam", "2024-01-05", "transfer", 0, 99),
    (14, None, "Lou", "Moe", "2024-01-01", "Completed", 0, 1),
    (15, None, "Max", "Noor", "2024-01-02", "Completed", 0, 1),
    (16, 110, "TEST", "Orr", "2024-01-05", "Completed", 0, 1),
]
CENSUS = [
    (100, "2024-01-09", "PlanA", "Lee"),
    (100, "2024-02-09", "PlanB", "Roy"),
    (101, "2024-01-04", "Self", "Lee"),
    (None, "2024-01-01", "PlanC", "Roy"),
]


def _inputs(spark):
    a = adm.stage_admissions(admissions(spark, ROWS))
    loc = adm.stage_locations(locations(spark, [(1, "North", "America/Denver"), (2, "South", "America/Chicago")]))
    c = adm.stage_census(census(spark, CENSUS))
    return a, loc, c


def test_fact_keeps_latest_real_discharge(spark):
    a, loc, c = _inputs(spark)
    fact = {r["episode_id"]: r for r in adm.admissions_fact(a, loc, c).collect()}
    assert set(fact) == {100, 101, 102, 107, 109, None}
    assert fact[100]["location_name"] == "South"
    assert (fact[100]["payor"], fact[100]["pricouns"]) == ("PlanB", "Roy")
    assert fact[101]["datedischarge"] is None  # an open stay counts as latest
    assert str(fact[102]["datedischarge"]) == "2024-01-05"  # the later transfer was filtered first
    assert fact[109]["location_name"] is None and fact[109]["dctype"] == "transfer"
    assert fact[None]["fname"] == "Max" and fact[None]["payor"] is None


def test_legacy_report_drops_null_error_flag(spark):
    a, loc, c = _inputs(spark)
    legacy = {r["episode_id"] for r in adm.legacy_admissions_report(a, loc, c).collect()}
    assert legacy == {100, 101, 102, 109, None}
    cols = adm.legacy_admissions_report(a, loc, c).columns
    assert cols[2] == "facility" and cols[-1] == "clinician"


def test_enriched_keeps_fan_out(spark):
    a, loc, c = _inputs(spark)
    # rows 1 and 2 (episode 100) each meet two census rows; row 3 and 4 one; the rest none
    assert adm.admissions_enriched(a, loc, c).count() == 18


def test_filter_audit_rules(spark):
    a, _, _ = _inputs(spark)
    got = {(r["location_id"], r["rule"]): r["rows"] for r in adm.admissions_filter_audit(a).collect()}
    assert got[(1, "missing_first_name")] == 1
    assert got[(1, "test_name")] == 3  # Battesti, NULL last name, TEST
    assert got[(1, "transfer_or_no_type")] == 2
    assert got[(1, "entered_in_error")] == 1
    assert got[(99, "kept")] == 1
    assert sum(got.values()) == len(ROWS)


def test_latest_discharge_per_episode(spark):
    a, _, _ = _inputs(spark)
    got = {r["episode_id"]: r for r in adm.latest_discharge_per_episode(a).collect()}
    assert got[101]["datedischarge"] is None and got[101]["id"] == 4
    assert str(got[102]["datedischarge"]) == "2024-03-05" and got[102]["admission_rows"] == 2
    assert got[None]["admission_rows"] == 2


def test_fact_plan_reduces_before_joining(spark):
    a, loc, c = _inputs(spark)
    plan = adm.admissions_fact(a, loc, c)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
