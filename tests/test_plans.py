"""Physical plans: pruned scans, group limits before shuffles, no Python in
the data path and no Cartesian products."""

from __future__ import annotations

import pytest

from caremart import jobs

JVM_ONLY = [
    "fct_admissions", "admissions_enriched", "legacy_admissions_report", "episode_stays", "readmissions_30d",
    "census_counsellor_match", "census_staff_as_of", "staff_valid", "source_test_suite", "staff_hours_per_day",
    "payor_changes_within_episode", "dev_cleanup_report", "census_missing_days",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_or_cartesian(spark, sf0001, name):
    if name == "fct_admissions":
        df = jobs.admissions_fact_plan(spark, sf0001)
    elif name == "admissions_enriched":  # the job returns the table it wrote
        df = jobs.adm.admissions_enriched(*(read(spark, sf0001) for read in (jobs._admissions, jobs._locations, jobs._census)))
    else:
        df = getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_fact_prunes_census_and_limits_before_shuffle(spark, sf0001):
    df = jobs.admissions_fact_plan(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    census_scans = [ln for ln in plan.splitlines() if "table_census" in ln and "ReadSchema" in ln]
    assert census_scans
    for ln in census_scans:
        schema = ln.split("ReadSchema: ")[1]
        assert schema.count(":") <= 4  # episode_id, datedoc, payor, pricouns
    assert "WindowGroupLimit" in plan


def _stays_for_timelines(spark, base):
    from caremart.plans import census

    return census.episode_stays(jobs._census(spark, base), with_rows=False)


@pytest.mark.parametrize("name,max_cols", [("stays_for_timelines", 3), ("approx_stay_quantiles", 4),
                                            ("census_daily_occupancy", 3), ("billed_by_payor_month", 7)])
def test_census_reports_prune_columns(spark, sf0001, name, max_cols):
    build = _stays_for_timelines if name == "stays_for_timelines" else getattr(jobs, name)
    plan = _plan(build(spark, sf0001))
    scans = [ln for ln in plan.splitlines() if "table_census" in ln and "ReadSchema" in ln]
    assert scans
    for ln in scans:
        assert ln.split("ReadSchema: ")[1].count(":") <= max_cols


def test_fact_reads_admissions_once_and_joins_census_without_reshuffle(spark, sf0001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.admissions_fact_plan(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("FileScan parquet [id_table_admissions") == 1
    lines = plan.splitlines()
    join_at = next(i for i, ln in enumerate(lines) if "SortMergeJoin [episode_id" in ln)
    below = lines[join_at + 1: join_at + 3]
    assert not any("Exchange" in ln for ln in below)


@pytest.mark.parametrize("name,table,most", [
    ("payor_changes_within_episode", "table_census", 1), ("payor_mix_by_location", "table_census", 1),
    ("census_counsellor_match", "table_census", 2), ("not_null_violations", "table_stafflocations", 1),
    ("accepted_values_violations", "table_stafflocations", 1),
])
def test_large_tables_are_scanned_few_times(spark, sf0001, name, table, most):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert 1 <= plan.count(f"/{table}.parquet]") <= most
