"""Runnable jobs: each takes a SparkSession and the folder that holds the raw
extracts, and returns a DataFrame.

These bind the generic operators and the plans to the raw tables.  Jobs whose
contract is to persist a table (the admissions fact, the staff history, the
check report) write it to a new folder under the shared checkpoint area
(``spark.checkpoint.dir``) and return the table read back from there.
Parameters such as run times default to values that cover the whole span of
the extracts; every job reads the full tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.columns import (
    clean_lower,
    normalize_name,
    parse_text_timestamp,
    render_text,
    text_to_boolean,
    wall_clock,
)
from caremart.operators import history as hist
from caremart.operators import quality as q
from caremart.operators.graph import connected_components
from caremart.operators.joins import as_of_join
from caremart.operators.reconcile import exempt_keys, reconcile_inventory
from caremart.operators.rows import best_per_key
from caremart.operators.sweep import next_value, previous_row, range_partitioned
from caremart.plans import admissions as adm
from caremart.plans import census as cen
from caremart.plans import check_history as checks
from caremart.plans import contracts
from caremart.plans import presence as pres
from caremart.plans import release
from caremart.plans import staff
from caremart.plans import staff_archive as archive
from caremart.sources import fs
from caremart.sources.tables import (
    materialize,
    publish_table,
    read_raw,
    read_table,
    scratch_path,
)

# Parameters that default to the whole span of the extracts.
DATA_START = dt.date(2023, 1, 1)
DATA_END = dt.date(2025, 12, 31)
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 2, 0, 0)

HISTORY_TRACKED = [
    "name", "name_norm", "email", "title", "role", "is_active", "primary_facility", "primary_facility_id",
]
HISTORY_COLUMNS = ["staff_id", *HISTORY_TRACKED, "valid_from", "valid_to"]

STG_ADMISSIONS_CONTRACT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("episode_id", T.LongType()),
    T.StructField("mrn", T.StringType()), T.StructField("program", T.StringType()),
    T.StructField("fname", T.StringType()), T.StructField("lname", T.StringType()),
    T.StructField("datedischarge", T.DateType()), T.StructField("dctype", T.StringType()),
    T.StructField("dcreason", T.StringType()), T.StructField("location_id", T.LongType()),
    T.StructField("eie", T.IntegerType()), T.StructField("updated_at", T.TimestampNTZType()),
])
STG_USERS_CONTRACT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at_text", T.StringType()),
])
DIM_STAFF_CONTRACT = T.StructType([
    T.StructField("staff_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("name_norm", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("primary_facility", T.StringType()),
    T.StructField("primary_facility_id", T.LongType()),
])
STG_ASSIGNMENTS_CONTRACT = T.StructType([
    T.StructField("staff_id", T.LongType()), T.StructField("facility_id", T.LongType()),
    T.StructField("facility_name", T.StringType()), T.StructField("is_primary", T.BooleanType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("updated_at_text", T.StringType()),
    T.StructField("datedoc_text", T.StringType()),
])


# --- raw inputs ------------------------------------------------------------


def _admissions(spark, base_dir):
    return adm.stage_admissions(read_raw(spark, base_dir, "admissions"))


def _census(spark, base_dir):
    return adm.stage_census(read_raw(spark, base_dir, "census"))


def _current_census(spark, base_dir, published=None):
    """The current census: the table published under that name, or else worked out from the extract."""
    return spark.table(published) if published else cen.current_census(_census(spark, base_dir))


def _locations(spark, base_dir):
    return adm.stage_locations(read_raw(spark, base_dir, "locations"))


def _users_raw(spark, base_dir):
    return read_raw(spark, base_dir, "users")


def _assign_raw(spark, base_dir):
    return read_raw(spark, base_dir, "stafflocations")


def _history(spark, base_dir):
    return read_table(spark, base_dir, "staff_history")


# --- admissions ------------------------------------------------------------


def stg_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged admissions, checked against their declared contract."""
    return q.enforce_contract(_admissions(spark, base_dir), STG_ADMISSIONS_CONTRACT, "stg_admissions")


def stg_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged locations: every facility field without the table suffix, checked against their declared contract."""
    return q.enforce_contract(_locations(spark, base_dir), T.StructType.fromDDL(contracts.STG_LOCATIONS), "stg_locations")


def stg_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged census: every census field without the table suffix, checked against its declared contract."""
    return q.enforce_contract(_census(spark, base_dir), T.StructType.fromDDL(contracts.STG_CENSUS), "stg_census")


def admissions_fact_plan(spark: SparkSession, base_dir: str, legacy: bool = False) -> DataFrame:
    """The admissions fact as a lazy plan over the raw tables."""
    return adm.admissions_fact(
        _admissions(spark, base_dir), _locations(spark, base_dir), _census(spark, base_dir), legacy=legacy
    )


def fct_admissions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the admissions fact and write it as a table later jobs read."""
    fact = admissions_fact_plan(spark, base_dir)
    return publish_table(spark, fact, "fct_admissions", out_path)


def admissions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every admission row with facility name and each matching census payer
    and counsellor, published under a name that other sessions read."""
    df = adm.admissions_enriched(_admissions(spark, base_dir), _locations(spark, base_dir), _census(spark, base_dir))
    return publish_table(spark, df, "admissions_enriched")


def legacy_admissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older report form of the fact (drops NULL error flags)."""
    return adm.legacy_admissions_report(
        _admissions(spark, base_dir), _locations(spark, base_dir), _census(spark, base_dir)
    )


def latest_discharge_per_episode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest discharge date of every episode over all its rows, unfiltered."""
    return adm.latest_discharge_per_episode(_admissions(spark, base_dir))


def admissions_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each fact rule removes, and rows kept, per facility id."""
    return adm.admissions_filter_audit(_admissions(spark, base_dir))


def discharges_by_location_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly fact discharges per facility and discharge type."""
    return adm.discharges_by_location_month(adm.latest_discharges(_admissions(spark, base_dir), _locations(spark, base_dir)))


def chart_audit_sample(spark: SparkSession, base_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible random sample of up to ``k`` fact rows per facility for chart review."""
    latest = adm.latest_discharges(_admissions(spark, base_dir), _locations(spark, base_dir))
    return adm.chart_audit_sample(latest, k=k, seed=seed)


def admissions_unknown_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission and census rows per facility id that matches no facility."""
    return adm.unknown_locations(_admissions(spark, base_dir), _census(spark, base_dir), _locations(spark, base_dir))


def open_episodes_without_census(spark: SparkSession, base_dir: str, as_of=DATA_END) -> DataFrame:
    """Open episodes with no census day in the 14 days up to ``as_of``."""
    return adm.open_episodes_without_census(_admissions(spark, base_dir), _census(spark, base_dir), as_of)


def render_update_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission update times rendered as millisecond text."""
    a = _admissions(spark, base_dir)
    return a.select("id", render_text("updated_at", a.schema["updated_at"].dataType).alias("updated_at_text"))


def approx_top_discharge_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent discharge reasons per facility."""
    return cen.top_discharge_reasons(_admissions(spark, base_dir))


# --- census ----------------------------------------------------------------


def census_current(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the current version of every census row once, as the table that payer and billing reports read.

    Those reports take its name as ``published``; without one they work it out themselves."""
    return publish_table(spark, _current_census(spark, base_dir), "census_current", out_path)


def episode_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of stay per episode from the daily census."""
    return cen.episode_stays(_census(spark, base_dir))


def census_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes with census gaps: missing days and the first one."""
    return cen.census_missing_days(_census(spark, base_dir))


def readmissions_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes starting within 30 days of the end of the patient's earlier episode."""
    return cen.readmissions_30d(cen.episode_stays(_census(spark, base_dir), with_rows=False))


def census_daily_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily patients and census rows per facility."""
    return cen.census_daily_occupancy(_census(spark, base_dir))


def payor_mix_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each facility's episodes per payer."""
    return cen.payor_mix_by_location(_census(spark, base_dir))


def counsellor_caseload_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct episodes and patient-days per counsellor."""
    return cen.counsellor_caseload_by_month(_census(spark, base_dir))


def billed_by_payor_month(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Billed, authorized and accrued amounts per payer and month."""
    return cen.billed_by_payor_month(_current_census(spark, base_dir, published))


def payor_changes_within_episode(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Episodes whose payer changes during the stay, with the first change day."""
    return cen.payor_changes_within_episode(_current_census(spark, base_dir, published))


def approx_patients_by_location_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct patients per facility and month."""
    return cen.approx_patients_by_location_month(_census(spark, base_dir))


def approx_stay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile days present per program."""
    stays = cen.episode_stays(_census(spark, base_dir), with_program=True, with_rows=False)
    return cen.approx_stay_quantiles(stays)


def length_of_stay_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of patients still in care after each number of days, per program, open stays counted fairly."""
    return cen.length_of_stay_curve(_admissions(spark, base_dir), _census(spark, base_dir))


def billing_restatement(spark: SparkSession, base_dir: str, reported_at=None) -> DataFrame:
    """Why the billed amount of each payer and month differs from what was reported earlier."""
    return cen.billing_restatement(_census(spark, base_dir), reported_at)


def occupancy_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Patients expected per facility on each day of the next four weeks."""
    return cen.occupancy_forecast(_census(spark, base_dir), as_of)


def census_version_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census rows whose loader versions disagree on the payer."""
    return cen.census_version_conflicts(_census(spark, base_dir))


def episode_payor_days(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Census days per episode and payer from the current census versions."""
    return cen.episode_payor_days(_current_census(spark, base_dir, published))


# --- presence --------------------------------------------------------------


def facilities_without_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities whose time zone is missing or unknown."""
    return pres.facilities_without_zone(spark, _locations(spark, base_dir))


def _presence_hours(spark, base_dir, start=None, end=None):
    return pres.presence_hours(spark, read_table(spark, base_dir, "staff_presence"), _locations(spark, base_dir), start, end)


def staff_hours_per_day(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Clean site-local presence hours per staff member divided by weekdays in [start, end].

    A side that is not given reaches as far as the reporting years do, or the
    events themselves where they go beyond."""
    if start is None or end is None:
        seen = read_table(spark, base_dir, "staff_presence").agg(F.min("ts").cast("date"), F.max("ts").cast("date")).first()
        start = start or min(DATA_START, seen[0] or DATA_START)
        end = end or max(DATA_END, seen[1] or DATA_END)
    return pres.staff_hours_per_day(_presence_hours(spark, base_dir, start, end), start, end)


def staff_hours_last_5_weekdays(spark: SparkSession, base_dir: str, as_of=DATA_END) -> DataFrame:
    """Clean presence hours per staff member on each of the last five weekdays."""
    first = min(pres.last_weekdays(dt.date.fromisoformat(str(as_of)[:10]), 5))
    return pres.staff_hours_last_weekdays(_presence_hours(spark, base_dir, first, as_of), as_of, 5)


def presence_without_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean presence at facilities where the staff member has no active assignment."""
    dedup = staff.staff_facilities_dedup(staff.stage_staff_locations(_assign_raw(spark, base_dir)))
    return pres.presence_without_assignment(read_table(spark, base_dir, "staff_presence"), dedup)


def presence_clean_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly share of presence audits that passed, per facility."""
    return pres.presence_clean_share(read_table(spark, base_dir, "staff_presence"))


# --- staff -----------------------------------------------------------------


def stg_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged users, checked against their contract; unknown flag text fails."""
    return q.enforce_contract(staff.stage_users(_users_raw(spark, base_dir), strict=True), STG_USERS_CONTRACT, "stg_users")


def stg_staff_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged staff-to-facility assignments, checked against their contract."""
    return q.enforce_contract(
        staff.stage_staff_locations(_assign_raw(spark, base_dir)), STG_ASSIGNMENTS_CONTRACT, "stg_staff_locations"
    )


def users_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every staff user."""
    return staff.users_current(staff.stage_users(_users_raw(spark, base_dir), strict=False))


def staff_facilities_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version of every staff-facility assignment."""
    return staff.staff_facilities_dedup(staff.stage_staff_locations(_assign_raw(spark, base_dir)))


def staff_primary_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    """One primary facility per staff member among active assignments."""
    return staff.staff_primary_facility(staff_facilities_dedup(spark, base_dir))


def staff_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff with a current user record and a primary facility id."""
    return staff.staff_valid_from_raw(_users_raw(spark, base_dir), _assign_raw(spark, base_dir))


def staff_facilities_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-facility rows whose staff member has no current user record."""
    current, _, primary = staff.staff_inputs(_users_raw(spark, base_dir), _assign_raw(spark, base_dir))
    return staff.staff_facilities_orphans(primary, current)


def normalize_staff_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct trimmed user name with its normalized matching form."""
    return staff.normalize_staff_names(_users_raw(spark, base_dir))


def parse_source_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct update-time text of the staff extracts with its parsed time."""
    return staff.parse_source_timestamps(_users_raw(spark, base_dir), _assign_raw(spark, base_dir))


def coerce_flag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct active-flag text with its boolean and validity."""
    return staff.coerce_flag_values(_users_raw(spark, base_dir))


def conform_contract_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw users cast to the staged-users contract, listing per row the fields
    whose non-NULL input does not fit."""
    raw = _users_raw(spark, base_dir)
    expected = {f"{c}_table_users" for c in ["id", "email", "name", "title", "role", "isactive", "updated_at"]}
    if set(raw.columns) != expected:
        missing, extra = sorted(expected - set(raw.columns)), sorted(set(raw.columns) - expected)
        raise ValueError(f"table_users does not have its declared columns: missing {missing}, extra {extra}")
    staged = raw.select(
        F.col("id_table_users").alias("user_id"),
        clean_lower("email_table_users").alias("email"),
        F.trim("name_table_users").alias("name"),
        clean_lower("title_table_users").alias("title"),
        clean_lower("role_table_users").alias("role"),
        F.col("isactive_table_users").alias("is_active"),
        F.col("updated_at_table_users").alias("updated_at_text"),
    )
    return q.conform_contract(staged, STG_USERS_CONTRACT, "stg_users", converters={"is_active": text_to_boolean})


# --- staff history ---------------------------------------------------------


def _valid_source(spark, base_dir):
    return staff.staff_valid_from_raw(_users_raw(spark, base_dir), _assign_raw(spark, base_dir)).select(
        "staff_id", *HISTORY_TRACKED
    )


def staff_history_initial(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS, out_path: str | None = None) -> DataFrame:
    """First run of the staff history, written to a new location."""
    h = hist.open_history(_valid_source(spark, base_dir), run_ts).select(*HISTORY_COLUMNS)
    path = out_path or scratch_path(spark, "staff_history")
    h.write.parquet(path)
    return spark.read.parquet(path)


def snapshot_run(spark: SparkSession, history: DataFrame, users_raw: DataFrame, assign_raw: DataFrame,
                 run_ts, out_path: str, strict: bool = False) -> DataFrame:
    """Apply one nightly snapshot to a stored history and write the result to
    ``out_path``, a new location (an existing one is refused, never replaced).
    Rerunning with the same inputs to another new location gives the same
    result.  With ``strict`` an unknown active-flag text fails the run before
    its history is finished."""
    source = staff.staff_valid_from_raw(users_raw, assign_raw, strict).select("staff_id", *HISTORY_TRACKED)
    new = hist.apply_changes(history.select(*HISTORY_COLUMNS), source, "staff_id", HISTORY_TRACKED, run_ts)
    new.write.parquet(out_path)
    return spark.read.parquet(out_path)


def staff_snapshot_run(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS, out_path: str | None = None) -> DataFrame:
    """Nightly update of the stored staff history, written to a new location."""
    path = out_path or scratch_path(spark, "staff_history")
    raw = _users_raw(spark, base_dir), _assign_raw(spark, base_dir)
    return snapshot_run(spark, _history(spark, base_dir), *raw, run_ts, path, strict=True)


def staff_history_replay(spark: SparkSession, base_dir: str, run_times=None, out_dir: str | None = None) -> DataFrame:
    """Rebuild the staff history by replaying the snapshot at past run times.

    Each run sees only the extract rows whose update time parses to a time at
    or before it.  The history after a run is written once to a new
    attempt folder under ``out_dir/run=<run time>``.  A run with a finished
    attempt is not repeated, and the first run goes on from the newest earlier
    one, so run times may come in parts.  An unfinished attempt is left aside.
    Without run times the replay has one each quarter, and one at the newest
    update where that is later.
    """
    whole_span = run_times is None
    if whole_span:
        run_times = [dt.datetime(y, m, 1) for y in (2023, 2024, 2025) for m in (4, 7, 10)] + [DEFAULT_AS_OF]
    root = out_dir or scratch_path(spark, "staff_history_replay")
    users = _users_raw(spark, base_dir).withColumn("__t", parse_text_timestamp("updated_at_table_users"))
    assign = _assign_raw(spark, base_dir).withColumn("__t", parse_text_timestamp("updated_at_table_stafflocations"))
    users, assign = (materialize(spark, x, "replay-input") for x in (users, assign))
    if whole_span:
        newest = users.select("__t").union(assign.select("__t")).agg(F.max("__t")).first()[0]
        run_times += [newest] if newest and newest > run_times[-1] else []
    history = None
    for ts in sorted(run_times):
        name = f"run={wall_time(ts):%Y%m%dT%H%M%S%f}"
        run_dir = f"{root}/{name}"
        if history is None:
            earlier = [d for d in sorted(fs.list_dirs(spark, root)) if d.startswith("run=") and d < name]
            finished = [x for d in earlier if (x := _finished_attempt(spark, f"{root}/{d}"))]
            history = spark.read.parquet(finished[-1]) if finished else None
        done = _finished_attempt(spark, run_dir)
        if done:
            history = spark.read.parquet(done)
            continue
        path = f"{run_dir}/attempt={uuid.uuid4().hex[:12]}"
        t = wall_clock(ts)
        u = users.filter(F.col("__t") <= t).drop("__t")
        a = assign.filter(F.col("__t") <= t).drop("__t")
        if history is None:
            source = staff.staff_valid_from_raw(u, a).select("staff_id", *HISTORY_TRACKED)
            hist.open_history(source, ts).select(*HISTORY_COLUMNS).write.parquet(path)
            history = spark.read.parquet(path)
        else:
            history = snapshot_run(spark, history, u, a, ts, path)
    return history


def wall_time(ts) -> dt.datetime:
    """A run time given as a datetime or ISO text."""
    return ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(str(ts))


def _finished_attempt(spark: SparkSession, run_dir: str) -> str | None:
    """The first attempt under ``run_dir`` whose write completed, if any."""
    for name in fs.list_dirs(spark, run_dir):
        if name.startswith("attempt=") and fs.exists(spark, f"{run_dir}/{name}/_SUCCESS"):
            return f"{run_dir}/{name}"
    return None


def dim_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current staff: the open versions of the stored history, published under a name that other sessions read."""
    d = hist.current_versions(_history(spark, base_dir)).select("staff_id", *HISTORY_TRACKED)
    return publish_table(spark, q.enforce_contract(d, DIM_STAFF_CONTRACT, "dim_staff"), "dim_staff")


def census_staff_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each census day with its counsellor's history version valid on that day."""
    c = _census(spark, base_dir).select("id", "datedoc", "staff_id")
    h = _history(spark, base_dir).select(
        "staff_id", "name", "title", "primary_facility_id", "valid_from", "valid_to"
    )
    j = as_of_join(c, h, "staff_id", F.col("datedoc").cast("timestamp_ntz"))
    return j.select("id", "datedoc", "staff_id", "name", "title", "primary_facility_id", "valid_from")


def census_counsellor_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census counsellors linked to the staff dimension by id, or by a unique
    normalized name when the id is missing.

    Two branches over the census, split on whether the id is present (the
    filter pushes into the scan): rows with an id join the dimension's ids,
    rows without one join the names that belong to exactly one staff member.
    Both lookups are one row per key and staff-sized, so nothing fans out and
    adaptive execution broadcasts them."""
    c = _census(spark, base_dir).select("id", "staff_id", "pricouns")
    d = hist.current_versions(_history(spark, base_dir)).select("staff_id", "name_norm")
    ids = d.select(F.col("staff_id").alias("__sid")).distinct()
    names = (
        d.filter(F.col("name_norm").isNotNull() & (F.col("name_norm") != ""))
        .groupBy("name_norm")
        .agg(F.count_distinct("staff_id").alias("__n"), F.min("staff_id").alias("__nid"))
        .filter(F.col("__n") == 1)
        .select(F.col("name_norm").alias("__norm"), "__nid")
    )
    by_id = c.filter(F.col("staff_id").isNotNull()).join(ids, F.col("staff_id") == F.col("__sid"), "left").select(
        "id", "staff_id", "pricouns", F.col("__sid").alias("matched_staff_id"),
        F.when(F.col("__sid").isNotNull(), F.lit("id")).alias("matched_by"),
    )
    no_id = c.filter(F.col("staff_id").isNull()).withColumn("__cn", normalize_name("pricouns"))
    by_name = no_id.join(names, F.col("__cn") == F.col("__norm"), "left").select(
        "id", "staff_id", "pricouns", F.col("__nid").alias("matched_staff_id"),
        F.when(F.col("__nid").isNotNull(), F.lit("name")).alias("matched_by"),
    )
    return by_id.unionByName(by_name)


def staff_per_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current staff headcount per primary facility and active flag."""
    d = hist.current_versions(_history(spark, base_dir))
    return d.groupBy("primary_facility_id", "is_active").agg(F.count_distinct("staff_id").alias("staff"))


def staff_facility_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each staff member's primary facility changed across the history."""
    h = _history(spark, base_dir).select("staff_id", "primary_facility_id", "valid_from")
    parts = range_partitioned(spark, h, "staff_id", ["valid_from"], "facility-moves")
    moved = previous_row(parts, "staff_id", ["valid_from"], ["primary_facility_id"], "__prev").withColumn(
        "__move", F.col("__prev").isNotNull() & ~F.col("__prev.primary_facility_id").eqNullSafe(F.col("primary_facility_id"))
    )
    return moved.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("__move").alias("moves"),
        F.max(F.when(F.col("__move"), F.col("valid_from"))).alias("last_move"),
    )


def staff_history_from_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dated history of user attributes from every user version in the extract."""
    u = staff.stage_users(_users_raw(spark, base_dir), strict=False)
    u = u.withColumn("valid_from", parse_text_timestamp("updated_at_text")).filter(F.col("valid_from").isNotNull())
    order = [
        F.col("name").asc_nulls_last(), F.col("email").asc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("role").asc_nulls_last(), F.col("is_active").asc_nulls_last(),
    ]
    one = best_per_key(u, ["user_id", "valid_from"], order)
    attrs = ["email", "name", "title", "role", "is_active"]
    parts = range_partitioned(spark, one.select("user_id", "valid_from", *attrs), "user_id", ["valid_from"], "user-versions")
    with_prev = previous_row(parts, "user_id", ["valid_from"], attrs, "__prev")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"__prev.{a}").eqNullSafe(F.col(a))
    kept = with_prev.filter(F.col("__prev").isNull() | ~same).select("user_id", "valid_from", *attrs)
    kept_parts = range_partitioned(spark, kept, "user_id", ["valid_from"], "user-versions-kept")
    dated = next_value(kept_parts, "user_id", ["valid_from"], "valid_from", "valid_to")
    return dated.select("user_id", *attrs, "valid_from", "valid_to")


def staff_history_compaction(spark: SparkSession, base_dir: str, keep_days: int = 90, out_root: str | None = None) -> DataFrame:
    """Fold the stored runs and the log of the staff history into one copy, then list the runs that can go.

    The copy is written to ``<out_root>/snapshot`` in the form of a run.  Only when it
    is complete, ``<out_root>/removable_runs`` names the runs more than ``keep_days``
    older than the newest; whoever keeps the runs may then delete them."""
    root = out_root or scratch_path(spark, "staff_history_compaction")
    runs = read_table(spark, base_dir, "staff_history_runs")
    archive.compacted_history(runs, read_table(spark, base_dir, "staff_history_log")).write.parquet(f"{root}/snapshot")
    archive.removable_runs(runs, keep_days).write.parquet(f"{root}/removable_runs")
    return spark.read.parquet(f"{root}/snapshot").drop("run_ts")


def staff_history_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff history on two time axes: when a version was valid, and when it was known."""
    return archive.history_as_known(spark, read_table(spark, base_dir, "staff_history_runs"), read_table(spark, base_dir, "staff_history_log"))


def staff_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids grouped into people through shared normalized e-mail addresses."""
    raw = _users_raw(spark, base_dir)
    ids = raw.select(F.col("id_table_users").alias("user_id")).distinct()
    email = clean_lower("email_table_users")
    edges = raw.select(F.col("id_table_users").alias("user_id"), email.alias("email")).filter(
        F.col("email").isNotNull() & (F.col("email") != "") & F.col("user_id").isNotNull()
    )
    comp = connected_components(spark, edges, "user_id", "email")
    labelled = ids.join(comp, "user_id", "left").select(
        "user_id", F.coalesce(F.col("component"), F.col("user_id")).alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


# --- checks ----------------------------------------------------------------


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged assignment rows missing a required field, one row per missing field.

    One scan: each row lists its missing fields and is exploded over them."""
    s = staff.stage_staff_locations(_assign_raw(spark, base_dir))
    required = ["staff_id", "facility_id", "facility_name", "is_primary", "is_active"]
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    return s.select(
        F.explode(missing).alias("column_name"), "staff_id", "facility_id", "facility_name", "updated_at_text"
    )


def unique_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids that occur on more than one raw user row."""
    u = _users_raw(spark, base_dir).select(F.col("id_table_users").alias("user_id"))
    return q.check_unique(u, "user_id")


def unique_combination_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff-facility pairs on more than one raw assignment row."""
    a = _assign_raw(spark, base_dir).select(
        F.col("staff_id_table_stafflocations").alias("staff_id"),
        F.col("location_id_table_stafflocations").alias("facility_id"),
    )
    return q.check_unique_combination(a, ["staff_id", "facility_id"])


def accepted_values_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment flag values other than 0 and 1.

    One scan: both flags are unpivoted with ``stack`` and checked together."""
    a = _assign_raw(spark, base_dir).select(
        F.expr("stack(2, 'isprimary', CAST(isprimary_table_stafflocations AS INT), "
               "'isactive', CAST(isactive_table_stafflocations AS INT)) AS (column_name, value)")
    )
    return (
        a.filter(F.col("value").isNotNull() & ~F.col("value").isin(0, 1))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def relationship_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment rows whose staff member has no user record."""
    a = _assign_raw(spark, base_dir).select(
        F.col("staff_id_table_stafflocations").alias("staff_id"),
        F.col("location_id_table_stafflocations").alias("facility_id"),
        F.trim("name_table_stafflocations").alias("facility_name"),
        F.col("updated_at_table_stafflocations").alias("updated_at_text"),
    )
    u = _users_raw(spark, base_dir).select(F.col("id_table_users").alias("user_id"))
    return q.check_relationship(a, "staff_id", u, "user_id")


def duplicate_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, distinct and duplicate row counts of each raw extract.

    One pass per table: rows are grouped on all columns (NULL equal to NULL)
    with map-side combining, then the group sizes are summed."""
    parts = []
    for t in ["admissions", "census", "users", "stafflocations"]:
        raw = read_raw(spark, base_dir, t)
        if t == "census":  # replays of a census row share its loader key and version
            raw = raw.select("table_census_precog_key", "precog_delta_version_table_census")
        groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            groups.agg(F.sum("__n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(f"table_{t}").alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                "distinct_rows",
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest update of the user and assignment extracts, graded 48/72 hours."""
    u = q.check_freshness(_users_raw(spark, base_dir), "updated_at_table_users", as_of)
    a = q.check_freshness(_assign_raw(spark, base_dir), "updated_at_table_stafflocations", as_of)
    return u.select(F.lit("table_users").alias("source_table"), "*").unionByName(
        a.select(F.lit("table_stafflocations").alias("source_table"), "*")
    )


def quality_checks(spark: SparkSession, base_dir: str, dim: DataFrame | None = None) -> list[q.Check]:
    """The project's declared checks over staged, intermediate and mart tables."""
    C = q.Check
    tf = [True, False]

    def built(df: DataFrame) -> DataFrame:
        """Written once, so that each check reads the table and not its sources."""
        return materialize(spark, df, "checked-table")

    sa = _admissions(spark, base_dir)
    ss = built(staff.stage_staff_locations(_assign_raw(spark, base_dir)))
    su = built(staff.stage_users(_users_raw(spark, base_dir), strict=False, rejected="rejected_flag"))
    dedup = built(staff.staff_facilities_dedup(ss))
    primary = built(staff.staff_primary_facility(dedup))
    current = built(staff.users_current(su))
    valid = built(staff.staff_valid(primary, current))
    known = valid.select("user_id").join(current.filter("rejected_flag IS NOT NULL"), "user_id")
    orphans = built(staff.staff_facilities_orphans(primary, current))
    dim = hist.current_versions(_history(spark, base_dir)) if dim is None else dim
    return [
        q.not_null_check("stg_admissions", sa, "id"),
        q.not_null_check("stg_admissions", sa, "dcreason", "warn"),
        C("stg_admissions", "unique", "id", q.check_unique(sa, "id")),
        C("stg_admissions", "unique", "dcreason", q.check_unique(sa, "dcreason"), "warn"),
        *[q.not_null_check("stg_staff_locations", ss, c)
          for c in ["staff_id", "facility_id", "facility_name", "is_primary", "is_active"]],
        C("stg_staff_locations", "accepted_values", "is_primary", q.check_accepted_values(ss, "is_primary", tf)),
        C("stg_staff_locations", "accepted_values", "is_active", q.check_accepted_values(ss, "is_active", tf)),
        C("stg_staff_locations", "relationship", "staff_id", q.check_relationship(ss, "staff_id", su, "user_id"), "warn"),
        q.not_null_check("stg_users", su, "user_id"),
        C("stg_users", "unique", "user_id", q.check_unique(su, "user_id")),
        q.not_null_check("stg_users", su, "email"),
        q.not_null_check("staff_facilities_dedup", dedup, "staff_id"),
        q.not_null_check("staff_facilities_dedup", dedup, "facility_id"),
        C("staff_facilities_dedup", "accepted_values", "is_primary", q.check_accepted_values(dedup, "is_primary", tf)),
        C("staff_facilities_dedup", "accepted_values", "is_active", q.check_accepted_values(dedup, "is_active", tf)),
        q.not_null_check("staff_primary_facility", primary, "staff_id"),
        C("staff_primary_facility", "unique", "staff_id", q.check_unique(primary, "staff_id")),
        C("staff_primary_facility", "unique_combination", "staff_id", q.check_unique_combination(primary, ["staff_id"])),
        q.not_null_check("users_current", current, "user_id"),
        C("users_current", "unique", "user_id", q.check_unique(current, "user_id")),
        C("users_current", "accepted_values", "is_active", q.check_accepted_values(current, "rejected_flag", [])),
        q.not_null_check("staff_valid", valid, "staff_id"),
        q.not_null_check("staff_valid", valid, "user_id"),
        q.not_null_check("staff_valid", valid, "primary_facility_id"),
        C("staff_valid", "unique_combination", "staff_id", q.check_unique_combination(valid, ["staff_id"])),
        C("staff_valid", "accepted_values", "is_active", q.check_accepted_values(known, "rejected_flag", [])),
        C("staff_valid", "relationship", "staff_id", q.check_relationship(valid, "staff_id", current, "user_id")),
        q.not_null_check("staff_facilities_orphans", orphans, "staff_id"),
        C("staff_facilities_orphans", "unique_combination", "staff_id,primary_facility_id",
          q.check_unique_combination(orphans, ["staff_id", "primary_facility_id"])),
        q.not_null_check("dim_staff", dim, "staff_id"),
        q.not_null_check("dim_staff", dim, "name"),
        q.not_null_check("dim_staff", dim, "name_norm"),
        C("dim_staff", "unique", "staff_id", q.check_unique(dim, "staff_id")),
        C("dim_staff", "accepted_values", "is_active", q.check_accepted_values(dim, "is_active", tf)),
    ]


def source_test_suite(spark: SparkSession, base_dir: str, out_path: str | None = None, dim: DataFrame | None = None) -> DataFrame:
    """Grade every declared check and write the report as a table.

    The staff dimension is ``dim``, or by default that of the stored history."""
    report = q.quality_report(quality_checks(spark, base_dir, dim))
    path = out_path or scratch_path(spark, "source_test_suite")
    report.write.parquet(path)
    return spark.read.parquet(path)


def staging_checks_over_time(spark: SparkSession, base_dir: str, summaries: str | None = None) -> DataFrame:
    """Failures of each staging check on every load day.

    With ``summaries``, the path of a table of summaries from earlier loads, the
    folder holds new rows only, and both count."""
    tables = {
        "stg_admissions": _admissions(spark, base_dir),
        "stg_staff_locations": staff.stage_staff_locations(_assign_raw(spark, base_dir)),
        "stg_users": staff.stage_users(_users_raw(spark, base_dir), strict=False),
    }
    parts = [checks.summarise(model, table) for model, table in tables.items()]
    summary = checks.merge(parts + ([spark.read.parquet(summaries)] if summaries else []))
    return checks.failures_by_day(materialize(spark, summary, "check-summary"))


# --- housekeeping ----------------------------------------------------------

DEVELOPER_SCHEMA_SUFFIXES = ["staging", "int", "marts", "snapshots"]
CLEANUP_KINDS = ["BASE TABLE", "VIEW", "MATERIALIZED VIEW"]


def cleanup_allowlist_keys(spark: SparkSession, base_dir: str, inline_keys=()) -> DataFrame:
    """Exempt object keys: inline keys plus the allow-list table."""
    return exempt_keys(spark, list(inline_keys), read_table(spark, base_dir, "cleanup_allowlist"))


def _most_frequent(df: DataFrame, column: str) -> str | None:
    """The value that most rows hold, the smallest of several such; None without any."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    first = counts.orderBy(F.desc("n"), column).first()
    return first[0] if first else None


def dev_cleanup_report(spark: SparkSession, base_dir: str, database: str | None = None,
                       schemas=None, kinds=CLEANUP_KINDS, inline_keys=(),
                       package: str | None = None) -> DataFrame:
    """Objects left in developer schemas that the project no longer expects and
    nobody exempted.  With ``schemas`` None every developer schema (one ending
    in a standard layer suffix) is in scope.  The database is by default the one
    that holds most live objects, and the package the one of most nodes: the
    project's own, since installed packages bring few."""
    objects = read_table(spark, base_dir, "warehouse_objects")
    nodes = read_table(spark, base_dir, "manifest_nodes")
    database = database or _most_frequent(objects, "database_name")
    package = package or _most_frequent(nodes, "package_name")
    live = objects.filter(F.col("database_name") == database).select("schema_name", "name", "kind")
    expected = nodes.filter(
        (F.col("database_name") == database)
        & (F.col("package_name") == package)
        & F.col("resource_type").isin("model", "snapshot")
    ).select("schema_name", F.coalesce("alias", "name").alias("name"))
    exempt = cleanup_allowlist_keys(spark, base_dir, inline_keys)
    return reconcile_inventory(live, expected, exempt, schemas, kinds, DEVELOPER_SCHEMA_SUFFIXES)


# --- reports for managers, billing and analysts ------------------------------


def staff_presence_hourly(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the hourly presence fact, the source of the hours figures and the managers' dashboard."""
    hourly = pres.presence_hourly(spark, read_table(spark, base_dir, "staff_presence"), _locations(spark, base_dir))
    return publish_table(spark, hourly, "staff_presence_hourly", out_path)


def facility_coverage_by_day(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Patients against staff present, per facility and day, to find days with too few staff."""
    presence, locations = read_table(spark, base_dir, "staff_presence"), _locations(spark, base_dir)
    return pres.facility_coverage(spark, _current_census(spark, base_dir, published), presence, locations)


def therapist_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caseload, patient-days and presence hours side by side, per staff member and month."""
    return pres.scorecard(_history(spark, base_dir), _census(spark, base_dir), _presence_hours(spark, base_dir))


def census_after_discharge(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Episodes whose census goes on after discharge, with what was billed since, to correct accounts."""
    return cen.census_after_discharge(_admissions(spark, base_dir), _current_census(spark, base_dir, published))


def episode_census_payor_timeline(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """The payer in force on each census day of an episode, for billing audits."""
    return cen.payor_timeline(_current_census(spark, base_dir, published))


def masked_admissions(spark: SparkSession, base_dir: str, secret: str | None = None, min_patients: int = 10) -> DataFrame:
    """Admissions for analysts, without anything that names a patient.

    Without a secret each call makes a new one, so its keys fit no other run."""
    keys = adm.masking_keys(spark, secret or uuid.uuid4().hex)
    return adm.masked_admissions(_admissions(spark, base_dir), keys, min_patients)


def group_safe_admissions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Admissions for release: each row only tells what it shares with at least ``k`` patients."""
    return release.group_safe(spark, _admissions(spark, base_dir), k)


# --- learned jobs ----------------------------------------------------------


def discharge_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for open episodes: probability of ending against advice or by
    lost contact, learned from closed episodes."""
    from caremart.plans import models

    return models.discharge_outcome_scores(_admissions(spark, base_dir), _census(spark, base_dir), _locations(spark, base_dir))


def counsellor_name_matcher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census rows with no counsellor id and no exact name match, linked to
    staff by a learned name matcher."""
    from caremart.plans import models

    users = staff.stage_users(_users_raw(spark, base_dir), strict=False)
    dim = hist.current_versions(_history(spark, base_dir))
    return models.counsellor_matches(_census(spark, base_dir), users, dim)


# --- the nightly run -------------------------------------------------------


def nightly_refresh(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_AS_OF,
                    out_root: str | None = None) -> DataFrame:
    """The nightly run: stage and contract-check the extracts, apply the staff
    snapshot to the stored history, rebuild the admissions fact and staff
    dimension, and grade source freshness and the data checks, those of the
    dimension on the table just built.

    Every output goes to a new folder under ``out_root``; the returned table
    lists each step with the rows it wrote and its status.
    """
    root = (out_root or scratch_path(spark, "nightly_refresh")).rstrip("/")
    for check in (stg_admissions, stg_census, stg_locations):
        check(spark, base_dir)  # contract only; the fact reads the raw tables itself
    # The staff extracts are built as tables: an unknown active-flag text fails
    # the run here, as the staging model would.
    stg_users(spark, base_dir).write.parquet(f"{root}/stg_users")
    stg_staff_locations(spark, base_dir).write.parquet(f"{root}/stg_staff_locations")

    fresh = source_freshness(spark, base_dir, as_of)
    fresh.write.parquet(f"{root}/source_freshness")
    history = snapshot_run(spark, _history(spark, base_dir), _users_raw(spark, base_dir), _assign_raw(spark, base_dir),
                           run_ts, f"{root}/staff_history")
    fact = fct_admissions(spark, base_dir, f"{root}/fct_admissions")
    dim = hist.current_versions(history).select("staff_id", *HISTORY_TRACKED)
    dim = publish_table(spark, dim, "dim_staff", f"{root}/dim_staff")
    report = source_test_suite(spark, base_dir, f"{root}/test_report", dim)

    def step(name: str, df: DataFrame, status: F.Column) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), status.alias("status")).select(
            F.lit(name).alias("step"), F.lit(f"{root}/{name}").alias("path"), "rows", "status"
        )

    worst = F.when(F.max(F.col("status") == "error"), F.lit("error")).when(
        F.max(F.col("status") == "warn"), F.lit("warn")).otherwise(F.lit("pass"))
    return (
        step("stg_users", spark.read.parquet(f"{root}/stg_users"), F.lit("done"))
        .unionByName(step("stg_staff_locations", spark.read.parquet(f"{root}/stg_staff_locations"), F.lit("done")))
        .unionByName(step("test_report", report, worst))
        .unionByName(step("source_freshness", spark.read.parquet(f"{root}/source_freshness"), worst))
        .unionByName(step("staff_history", history, F.lit("done")))
        .unionByName(step("fct_admissions", fact, F.lit("done")))
        .unionByName(step("dim_staff", dim, F.lit("done")))
    )
