"""Reports on the daily census: stays, gaps, readmissions, occupancy, payer
mix, caseloads, billing, and approximate summaries.

The census is the largest table and one facility holds a large share of its
rows, so every report here is an aggregation with partial (map-side) combine,
or a window over one row per episode after such an aggregation; none holds a
facility's raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.columns import month_start, wall_clock
from caremart.operators.rows import best_per_key
from caremart.operators.sketches import frequent_items
from caremart.operators.sweep import range_partitioned, running_max
from caremart.plans.admissions import real_discharge_filter

#: Weight of a week against the one after it, from nearly the last week alone to an average over years.
DECAYS = np.array([0.3, 0.6, 0.8, 0.9, 0.95, 0.98, 1.0])


def current_census(census: DataFrame) -> DataFrame:
    """Per loader row key, the row with the highest version (copies collapse)."""
    return best_per_key(
        census, ["table_census_precog_key"], [F.col("precog_delta_version").desc_nulls_last()]
    )


def episode_stays(census: DataFrame, with_program: bool = False, with_rows: bool = True) -> DataFrame:
    """Per non-NULL episode: first and last census day, distinct days present,
    the smallest MRN and, with ``with_rows``, distinct census rows (replays
    count once).

    Replays of a row share its loader key and version, so the count needs these
    two columns and no others; duplicates cannot change the other figures."""
    program = ["pgmname"] if with_program else []
    rows = census.filter(F.col("episode_id").isNotNull())
    if with_rows:
        rows = rows.select("episode_id", "mrn", "datedoc", *program, "table_census_precog_key", "precog_delta_version").distinct()
    else:
        rows = rows.select("episode_id", "mrn", "datedoc", *program)
    aggs = [
        F.min("mrn").alias("mrn"),
        F.min("datedoc").alias("first_day"),
        F.max("datedoc").alias("last_day"),
        F.count_distinct("datedoc").alias("days_present"),
    ]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("census_rows"))
    if with_program:
        aggs.append(F.min("pgmname").alias("pgmname"))
    return rows.groupBy("episode_id").agg(*aggs)


def census_missing_days(census: DataFrame) -> DataFrame:
    """Episodes with days between their first and last census day that have
    no census row; with the number of such days and the first one.

    The gap scan is a window per episode over its distinct census days, which
    the calendar bounds (one row per day of the stay)."""
    days = (
        census.filter(F.col("episode_id").isNotNull() & F.col("datedoc").isNotNull())
        .select("episode_id", "datedoc")
        .distinct()
    )
    w = Window.partitionBy("episode_id").orderBy("datedoc")
    gaps = days.withColumn("__prev", F.lag("datedoc").over(w))
    return (
        gaps.groupBy("episode_id")
        .agg(
            F.min("datedoc").alias("first_day"),
            F.max("datedoc").alias("last_day"),
            F.count(F.lit(1)).alias("days_present"),
            F.min(F.when(F.datediff("datedoc", "__prev") > 1, F.date_add("__prev", 1))).alias("first_gap"),
        )
        .select(
            "episode_id",
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint").alias("missing_days"),
            "first_gap",
        )
        .filter(F.col("missing_days") > 0)
    )


def readmissions_30d(stays: DataFrame, window_days: int = 30) -> DataFrame:
    """Episodes that start within ``window_days`` after an earlier episode of
    the same patient ended.

    Written as a sweep over each patient's timeline rather than a self-join:
    every episode contributes an end event (at its last day) and a start
    query (at its first day).  Ordered by day, with multi-day ends before
    starts and one-day ends after them on the same day, the running maximum of
    end days seen so far is exactly the latest end of an earlier episode that
    ended on or before the start.  No pairs of episodes are formed, and the
    sweep runs over range partitions, so a patient with a very long history
    is spread over several tasks.
    """
    s = stays.filter(F.col("mrn").isNotNull() & F.col("first_day").isNotNull()).select(
        "episode_id", "mrn", "first_day", "last_day"
    )
    ends = s.select(
        "mrn",
        F.col("last_day").alias("day"),
        F.when(F.col("first_day") < F.col("last_day"), F.lit(0)).otherwise(F.lit(2)).alias("slot"),
        F.col("last_day").alias("end_day"),
        F.lit(None).cast("bigint").alias("episode_id"),
    )
    starts = s.select(
        "mrn",
        F.col("first_day").alias("day"),
        F.lit(1).alias("slot"),
        F.lit(None).cast("date").alias("end_day"),
        "episode_id",
    )
    events = range_partitioned(stays.sparkSession, ends.unionByName(starts), "mrn", ["day", "slot"], "readmission-events")
    swept = running_max(events, "mrn", ["day", "slot"], "end_day", "prior_last_day")
    gap = F.datediff(F.col("day"), F.col("prior_last_day"))
    return swept.filter(
        (F.col("slot") == 1) & F.col("prior_last_day").isNotNull() & (gap >= 0) & (gap <= window_days)
    ).select(
        "episode_id",
        "mrn",
        F.col("day").alias("first_day"),
        "prior_last_day",
        gap.cast("int").alias("gap_days"),
    )


def census_daily_occupancy(census: DataFrame) -> DataFrame:
    """Distinct patients (episodes) and raw rows per facility and day."""
    return (
        census.filter(F.col("datedoc").isNotNull())
        .groupBy("location_id", "datedoc")
        .agg(F.count_distinct("episode_id").alias("patients"), F.count(F.lit(1)).alias("census_rows"))
        .filter(F.col("patients") > 0)
    )


def payor_mix_by_location(census: DataFrame) -> DataFrame:
    """Share of each facility's episodes per payer (an episode with two payers
    counts under both).

    One census scan: the payers of each (facility, episode) are gathered into
    a small set (map-side combined), and the set's first element marks the
    episode once for the facility total.  The per-facility window runs over
    the aggregated (facility, payer) rows only."""
    per_episode = (
        census.filter(F.col("episode_id").isNotNull())
        .groupBy("location_id", "episode_id")
        .agg(F.array_sort(F.collect_set(F.struct("payor"))).alias("__payors"))
    )
    pairs = per_episode.select("location_id", F.posexplode("__payors").alias("__pos", "__p"))
    per_payor = pairs.groupBy("location_id", F.col("__p.payor").alias("payor")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(F.col("__pos") == 0).alias("__firsts")
    )
    total = F.sum("__firsts").over(Window.partitionBy("location_id"))
    return per_payor.select("location_id", "payor", "episodes", (F.col("episodes") / total).alias("share"))


def counsellor_caseload_by_month(census: DataFrame) -> DataFrame:
    """Per counsellor and month: distinct episodes and distinct patient-days."""
    rows = census.filter(
        F.col("staff_id").isNotNull() & F.col("episode_id").isNotNull() & F.col("datedoc").isNotNull()
    ).select("staff_id", month_start("datedoc").alias("month"), "episode_id", "datedoc").distinct()
    return rows.groupBy("staff_id", "month").agg(
        F.count_distinct("episode_id").alias("episodes"),
        F.count(F.lit(1)).alias("patient_days"),
    )


def billed_by_payor_month(current: DataFrame) -> DataFrame:
    """Billed, authorized and accrued amounts per payer and month, from the
    current census."""
    return (
        current.filter(F.col("datedoc").isNotNull())
        .groupBy("payor", month_start("datedoc").alias("month"))
        .agg(
            F.sum("billedamount").alias("billed"),
            F.sum("authorizedamount").alias("authorized"),
            F.sum("accruedamount").alias("accrued"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def payor_changes_within_episode(current: DataFrame) -> DataFrame:
    """Episodes whose payer changes during the stay, with the first day whose
    payer differs from one on an earlier day, from the current census.

    Each episode's distinct (day, payer) pairs are gathered once (their number
    is bounded by the stay's days), then array functions find the first day:
    if the first census day already has two payers, it is the next census day;
    otherwise it is the first day carrying another payer than the first day's.
    """
    rows = current.filter(F.col("episode_id").isNotNull() & F.col("datedoc").isNotNull() & F.col("payor").isNotNull())
    per_episode = rows.groupBy("episode_id").agg(
        F.collect_set(F.struct("datedoc", "payor")).alias("s"), F.min("datedoc").alias("d0")
    )
    firsts = per_episode.withColumn(
        "p0s", F.array_distinct(F.transform(F.filter("s", lambda x: x["datedoc"] == F.col("d0")), lambda x: x["payor"]))
    ).withColumn("multi0", F.size("p0s") >= 2).withColumn("p0", F.col("p0s")[0])
    later = F.filter("s", lambda x: (x["datedoc"] > F.col("d0")) & (F.col("multi0") | (x["payor"] != F.col("p0"))))
    return firsts.select(
        "episode_id",
        F.size(F.array_distinct(F.transform("s", lambda x: x["payor"]))).cast("bigint").alias("payors"),
        F.array_min(F.transform(later, lambda x: x["datedoc"])).alias("first_change"),
    ).filter(F.col("payors") >= 2)


def approx_patients_by_location_month(census: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per facility and month (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return (
        census.filter(F.col("mrn").isNotNull() & F.col("datedoc").isNotNull())
        .groupBy("location_id", month_start("datedoc").alias("month"))
        .agg(F.approx_count_distinct("mrn", rsd).alias("patients"))
    )


def approx_stay_quantiles(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile days present per program; the
    rank error is at most 1/``accuracy`` of the program's episodes."""
    q = F.percentile_approx("days_present", [0.5, 0.9], accuracy)
    return stays.groupBy("pgmname").agg(F.count(F.lit(1)).alias("episodes"), q.alias("__q")).select(
        "pgmname", "episodes", F.col("__q")[0].cast("bigint").alias("p50"), F.col("__q")[1].cast("bigint").alias("p90")
    )


def top_discharge_reasons(adm: DataFrame, k: int = 5, counters: int = 100) -> DataFrame:
    """The ``k`` most frequent discharge reasons per facility, estimated in
    one pass with mergeable frequent-item summaries of ``counters`` entries.

    Each estimate is at most the true count and at least the true count minus
    1/(counters+1) of the facility's rows, so with 100 counters it is within
    1% and every reason above 20% of a facility's rows is among its top five.
    """
    est = frequent_items(adm, "location_id", "dcreason", counters).withColumnRenamed("n", "rows")
    w = Window.partitionBy("location_id").orderBy(F.col("rows").desc(), F.col("dcreason").asc())
    return est.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k).drop("__rn")

def census_version_conflicts(census: DataFrame) -> DataFrame:
    """Census rows whose loader versions disagree on the payer: per row key,
    the payer of the first and of the latest version and how many versions
    there are.  A later version that changes the payer rebills the day."""
    v = census.select("table_census_precog_key", "precog_delta_version", "episode_id", "datedoc", "payor").distinct()
    first = F.min_by(F.struct("payor"), "precog_delta_version")
    last = F.max_by(F.struct("payor", "episode_id", "datedoc"), "precog_delta_version")
    agg = v.groupBy("table_census_precog_key").agg(
        first.alias("__first"), last.alias("__last"),
        F.count_distinct("precog_delta_version").alias("versions"),
    )
    return agg.filter(~F.col("__first.payor").eqNullSafe(F.col("__last.payor"))).select(
        "table_census_precog_key",
        F.col("__last.episode_id").alias("episode_id"),
        F.col("__last.datedoc").alias("datedoc"),
        F.col("__first.payor").alias("first_payor"),
        F.col("__last.payor").alias("current_payor"),
        "versions",
    )


def episode_payor_days(current: DataFrame) -> DataFrame:
    """Distinct days of the current census per episode and payer: how a stay's
    days split between payers."""
    rows = current.filter(F.col("episode_id").isNotNull() & F.col("datedoc").isNotNull())
    return rows.groupBy("episode_id", "payor").agg(
        F.count_distinct("datedoc").alias("days"), F.min("datedoc").alias("first_day"), F.max("datedoc").alias("last_day")
    )


def payor_timeline(current: DataFrame) -> DataFrame:
    """One row per episode and day of the current census with the payer that its rows name.

    Of several the one updated last counts, then the smallest; a NULL payer gives way to any other."""
    order = [F.col("payor").isNull().asc(), F.col("updated_at").desc_nulls_last(), F.col("payor").asc()]
    return best_per_key(current.filter("episode_id IS NOT NULL AND datedoc IS NOT NULL"), ["episode_id", "datedoc"], order).select(
        "episode_id", "datedoc", "payor"
    )


def census_after_discharge(admissions: DataFrame, current: DataFrame) -> DataFrame:
    """Discharged episodes with later days in the current census: the last of them, how many, and what they billed."""
    kept = admissions.filter(real_discharge_filter() & F.col("episode_id").isNotNull())
    ends = kept.groupBy("episode_id").agg(F.max("datedischarge").alias("datedischarge"), F.count_if(F.col("datedischarge").isNull()).alias("open"))
    later = current.join(ends.filter("open = 0"), "episode_id").filter("datedoc > datedischarge")
    return later.groupBy("episode_id", "datedischarge").agg(
        F.max("datedoc").alias("last_census_day"), F.count_distinct("datedoc").alias("days_after"), F.sum("billedamount").alias("billed_after")
    )


def length_of_stay_curve(admissions: DataFrame, census: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of stays that last longer than each number of days, per program.

    A stay runs from the first census day to the latest discharge, both counted.
    One without a discharge date is open: it counts among the stays at risk up to
    its latest census day, and never as ended.  The curve is a window over one row
    per program and length, which the calendar bounds."""
    seen = census.filter("episode_id IS NOT NULL").groupBy("episode_id").agg(
        F.min("datedoc").alias("start"), F.max("datedoc").alias("last_seen"), F.min("pgmname").alias("pgmname")
    )
    ends = admissions.filter("episode_id IS NOT NULL").groupBy("episode_id").agg(
        F.max("datedischarge").alias("end"), (F.count_if(F.col("datedischarge").isNull()) > 0).alias("open")
    )
    days = F.datediff(F.when(F.col("open"), F.col("last_seen")).otherwise(F.col("end")), "start") + 1
    stays = seen.join(ends, "episode_id").select("pgmname", "open", days.cast("long").alias("days")).filter("days > 0")
    counts = stays.groupBy("pgmname", "days").agg(F.count(F.lit(1)).alias("stays"), F.count_if(~F.col("open")).alias("ended"))
    longer = Window.partitionBy("pgmname").orderBy(F.desc("days"))
    shorter = Window.partitionBy("pgmname").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(longer)).filter("ended > 0")
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter)
    return at_risk.select("pgmname", "days", "at_risk", "ended", staying.alias("still_in_care"))


def billing_restatement(census: DataFrame, reported_at=None) -> DataFrame:
    """Per payer and month, why the billed amount differs from what the rows written up to ``reported_at`` said.

    By default that is the first midnight of the latest census month.  Each row key
    has its highest version now and then; a key's amount is added to the group it
    is in now and taken from the one it was in then, under the reason for it."""
    if reported_at is None:
        reported_at = F.trunc(census.agg(F.max("datedoc").alias("d")).select("d").scalar(), "month")
    state = F.struct("payor", month_start("datedoc").alias("month"), F.coalesce("billedamount", F.lit(0.0)).alias("billed"))
    version = F.col("precog_delta_version")
    keys = census.groupBy("table_census_precog_key").agg(
        F.max_by(state, version).alias("now"),
        F.max_by(state, F.when(F.col("updated_at") <= wall_clock(reported_at), version)).alias("then"),
    )
    now, then = F.col("now"), F.col("then")
    stayed = then.isNotNull() & (F.struct(now.payor, now.month).eqNullSafe(F.struct(then.payor, then.month)))
    columns = ["billed_then", "added", "moved_in", "moved_out", "corrected", "billed_now"]

    def entry(group: Column, **amounts: Column) -> Column:
        return F.struct(group.payor.alias("payor"), group.month.alias("month"), *[amounts.get(c, F.lit(0.0)).alias(c) for c in columns])

    entries = F.array(
        F.when(stayed, entry(now, billed_then=then.billed, corrected=now.billed - then.billed, billed_now=now.billed)),
        F.when(then.isNull(), entry(now, added=now.billed, billed_now=now.billed)),
        F.when(then.isNotNull() & ~stayed, entry(now, moved_in=now.billed, billed_now=now.billed)),
        F.when(then.isNotNull() & ~stayed, entry(then, billed_then=then.billed, moved_out=then.billed)),
    )
    moves = keys.select(F.inline(F.filter(entries, lambda e: e["month"].isNotNull())))
    return moves.groupBy("payor", "month").agg(*[F.round(F.sum(c), 2).alias(c) for c in columns])


def _forecast(counts: np.ndarray, days: int) -> np.ndarray:
    """Expected counts of the next days from a daily series: an average over past weeks of the same weekday.

    Older weeks weigh less.  How much less is chosen for the series: what would have
    predicted its own last year best, four weeks at a time."""
    weeks = np.pad(counts, (-len(counts) % 7, 0)).reshape(-1, 7)
    ahead = -(-days // 7)
    level, weight = np.zeros((len(DECAYS), 7)), np.zeros((len(DECAYS), 1))
    errors = np.zeros(len(DECAYS))
    for k, week in enumerate(weeks):
        if k and k >= len(weeks) - 52:
            coming = weeks[k : k + ahead]
            errors += ((coming[None] - (level / weight)[:, None]) ** 2).sum((1, 2))
        level, weight = level * DECAYS[:, None] + week, weight * DECAYS[:, None] + 1
    best = int(errors.argmin())
    return np.tile(level[best] / weight[best], ahead)[:days]


def occupancy_forecast(census: DataFrame, as_of=None, days: int = 28) -> DataFrame:
    """Patients expected per facility on each of the ``days`` days after ``as_of``, by default the latest census day.

    Patients are counted per facility and day first, so a task sees one number per day of a facility."""
    as_of = dt.date.fromisoformat(str(as_of)) if as_of else census.agg(F.max("datedoc")).first()[0]
    known = census.filter((F.col("datedoc") <= F.lit(as_of)) & F.col("location_id").isNotNull() & F.col("episode_id").isNotNull())
    daily = known.groupBy("location_id", F.datediff(F.lit(as_of), "datedoc").alias("ago")).agg(F.count_distinct("episode_id").alias("patients"))

    def forecast(group: pa.Table) -> pa.Table:
        ago = group["ago"].to_numpy()
        counts = np.zeros(int(ago.max()) + 1)
        counts[len(counts) - 1 - ago] = group["patients"].to_numpy()
        dates = [as_of + dt.timedelta(days=k + 1) for k in range(days)]
        return pa.table({"location_id": pa.array([group["location_id"][0].as_py()] * days, pa.int64()), "day": dates, "expected_patients": _forecast(counts, days)})

    return daily.groupBy("location_id").applyInArrow(forecast, "location_id long, day date, expected_patients double")
