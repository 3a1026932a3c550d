"""Queries without reference SQL, checked against brute force, exact laws or
stated accuracy bounds on the regular extract."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from caremart import jobs
from caremart.plans import census as cen
from compare import duck, spark_rows


def test_identity_clusters_match_union_find(spark, sf001):
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.staff_identity_clusters(spark, sf001).collect()}
    rows = duck(sf001).sql(
        "SELECT id_table_users, lower(trim(email_table_users, ' ')) FROM table_users WHERE id_table_users IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for uid, email in rows:
        find(uid)
        if email:
            by_email[email].append(uid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {u: find(u) for u in parent}
    size = Counter(comp.values())
    assert got == {u: (c, size[c]) for u, c in comp.items()}


def test_approx_patients_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_patients_by_location_month(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT location_id_table_census, CAST(date_trunc('month', datedoc_table_census) AS DATE),"
        " count(DISTINCT mrn_table_census) FROM table_census"
        " WHERE mrn_table_census IS NOT NULL AND datedoc_table_census IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert set(got) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(got[(a, b)] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, sf001):
    stays = cen.episode_stays(jobs._census(spark, sf001), with_program=True, with_rows=False).collect()
    by_prog = defaultdict(list)
    for r in stays:
        by_prog[r["pgmname"]].append(r["days_present"])
    for r in jobs.approx_stay_quantiles(spark, sf001).collect():
        vals = sorted(by_prog[r["pgmname"]])
        n = len(vals)
        assert r["episodes"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_discharge_reasons(spark, sf001):
    got = defaultdict(dict)
    for r in jobs.approx_top_discharge_reasons(spark, sf001).collect():
        got[r["location_id"]][r["dcreason"]] = r["rows"]
    exact = duck(sf001).sql(
        "SELECT location_id_table_admissions, dcreason_table_admissions, count(*) FROM table_admissions"
        " WHERE dcreason_table_admissions IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    totals, counts = Counter(), {}
    for loc, reason, n in exact:
        totals[loc] += n
        counts[(loc, reason)] = n
    for loc, reasons in got.items():
        assert len(reasons) <= 5
        for reason, n in reasons.items():
            assert counts[(loc, reason)] - 0.01 * totals[loc] <= n <= counts[(loc, reason)]
    for (loc, reason), n in counts.items():
        if n > 0.2 * totals[loc]:
            assert reason in got[loc]


def test_chart_sample(spark, sf001):
    fact = jobs.admissions_fact_plan(spark, sf001).select("episode_id", "mrn", "location_name", "datedischarge", "dctype")
    s1 = jobs.chart_audit_sample(spark, sf001, k=3, seed=1)
    assert spark_rows(s1) == spark_rows(jobs.chart_audit_sample(spark, sf001, k=3, seed=1))
    assert s1.subtract(fact).count() == 0
    per_loc = Counter(r["location_name"] for r in fact.collect())
    got = Counter(r["location_name"] for r in s1.collect())
    assert got == Counter({k: min(3, v) for k, v in per_loc.items()})
    assert spark_rows(s1) != spark_rows(jobs.chart_audit_sample(spark, sf001, k=3, seed=2))


def test_snapshot_run_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="snap-")
    run_ts = dt.datetime(2026, 1, 1, 2)
    h1 = jobs.staff_snapshot_run(spark, sf001, run_ts, f"{root}/h1")
    again = jobs.snapshot_run(spark, h1, jobs._users_raw(spark, sf001), jobs._assign_raw(spark, sf001), run_ts, f"{root}/h2")
    assert spark_rows(again) == spark_rows(h1)
    opened = h1.filter(F.col("valid_to").isNull()).groupBy("staff_id").count()
    assert opened.filter("count > 1").count() == 0


def test_replay_resumes_to_the_same_history(spark, sf001):
    times = [dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)]
    whole = jobs.staff_history_replay(spark, sf001, times, tempfile.mkdtemp(prefix="replay-"))
    split_dir = tempfile.mkdtemp(prefix="replay-")
    jobs.staff_history_replay(spark, sf001, times[:2], split_dir)
    resumed = jobs.staff_history_replay(spark, sf001, times, split_dir)
    assert spark_rows(resumed) == spark_rows(whole)
    assert whole.filter(F.col("valid_to").isNull()).groupBy("staff_id").count().filter("count > 1").count() == 0


def test_source_test_suite_grades(spark, sf001):
    rep = {(r["model"], r["check"], r["column_name"]): r for r in jobs.source_test_suite(spark, sf001).collect()}
    assert len(rep) == 38
    for r in rep.values():
        assert (r["failures"] == 0) == (r["status"] == "pass")
    assert rep[("stg_admissions", "unique", "dcreason")]["status"] in ("warn", "pass")
    assert rep[("stg_users", "unique", "user_id")]["status"] == "error"


def test_nightly_refresh_writes_every_step(spark, sf001):
    steps = {r["step"]: r for r in jobs.nightly_refresh(spark, sf001, out_root=tempfile.mkdtemp(prefix="night-")).collect()}
    assert set(steps) == {"stg_users", "stg_staff_locations", "test_report", "source_freshness", "staff_history",
                          "fct_admissions", "dim_staff"}
    assert steps["test_report"]["rows"] == 38
    assert steps["fct_admissions"]["rows"] == jobs.admissions_fact_plan(spark, sf001).count()


def test_name_matcher_held_out_accuracy(spark, sf001):
    from caremart.operators.history import current_versions
    from caremart.plans import models, staff

    users = staff.stage_users(jobs._users_raw(spark, sf001), strict=False)
    keys = models.staff_name_variants(users, current_versions(jobs._history(spark, sf001)))
    _, test = models.train_name_matcher(jobs._census(spark, sf001), keys)
    scored = test.withColumn("score", models._positive_probability())
    best = models.best_per_key(scored, ["key"], [F.col("score").desc(), F.col("staff_id").asc()])
    assert best.count() > 0
    assert best.agg(F.avg("label")).first()[0] >= 0.8


def test_outcome_model_scores_open_episodes(spark, sf001):
    rows = jobs.discharge_outcome_model(spark, sf001).collect()
    assert all(0.0 <= r["p_unplanned_end"] <= 1.0 for r in rows)
    assert len({r["episode_id"] for r in rows}) == len(rows)
