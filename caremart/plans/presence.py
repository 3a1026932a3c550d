"""Staff presence: clean presence hours in site-local time, and audits of the
presence feed.

Presence times are UTC; each facility's IANA zone turns them into site-local
wall-clock time with daylight saving applied.  A zone name the JVM does not
know would make the conversion fail, so facilities are first matched against
the JVM's own list of region ids (a bounded list of a few hundred names).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.columns import week_start_monday
from caremart.operators.rows import best_per_key

WORK_START_HOUR = 8
WORK_END_HOUR = 20  # exclusive


def known_zones(spark: SparkSession) -> list[str]:
    """The region zone ids the JVM accepts (a fixed list of a few hundred).

    Without a JVM gateway the tz database shipped with Python stands in."""
    try:
        return sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        import zoneinfo

        return sorted(zoneinfo.available_timezones())


def facility_zones(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """(facility_id, tz) for facilities with a known zone, one row per id.

    The zone check is a set-membership test against the bounded list of
    zone ids, evaluated inside the scan's filter; no join is needed."""
    locs = locations.select(F.col("id").alias("facility_id"), "tz").filter(
        F.col("facility_id").isNotNull() & F.col("tz").isin(known_zones(spark))
    )
    return best_per_key(locs, ["facility_id"], [F.col("tz").asc()])


def facilities_without_zone(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """Facilities whose time zone is missing or not a zone id; their presence
    cannot be placed in local time and is left out of the hours reports."""
    return locations.select("id", "name", "tz").filter(
        F.col("tz").isNull() | ~F.col("tz").isin(known_zones(spark))
    ).select("id", "name", "tz", F.when(F.col("tz").isNull(), F.lit("missing")).otherwise(F.lit("unknown")).alias("reason"))


def presence_hours(spark: SparkSession, presence: DataFrame, locations: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (staff_id, day, hour) in site-local time, 08:00-20:00, from
    clean events at facilities with a known zone.

    With ``start`` or ``end`` only days in that range count, and the scan skips
    events more than a day outside it, since no zone is farther from UTC."""
    day = F.col("day")
    if start is not None:
        presence = presence.filter(F.col("ts") >= F.lit(str(_date(start) - dt.timedelta(days=1))).cast("timestamp_ntz"))
    if end is not None:
        presence = presence.filter(F.col("ts") < F.lit(str(_date(end) + dt.timedelta(days=2))).cast("timestamp_ntz"))
    in_range = (day >= F.lit(_date(start)) if start is not None else F.lit(True)) & (
        day <= F.lit(_date(end)) if end is not None else F.lit(True)
    )
    ev = presence.filter(F.col("is_clean") & F.col("facility_id").isNotNull()).select("staff_id", "facility_id", "ts")
    located = ev.join(facility_zones(spark, locations), "facility_id")
    local = F.convert_timezone(F.lit("UTC"), F.col("tz"), F.col("ts"))
    hours = located.select("staff_id", F.to_date(local).alias("day"), F.hour(local).alias("hour"))
    return hours.filter(in_range & (F.col("hour") >= WORK_START_HOUR) & (F.col("hour") < WORK_END_HOUR)).distinct()


def weekdays_between(start: dt.date, end: dt.date) -> int:
    """Monday-Friday dates in [start, end]."""
    if end < start:
        return 0
    days = (end - start).days + 1
    full, rest = divmod(days, 7)
    n = full * 5
    for i in range(rest):
        if (start + dt.timedelta(days=full * 7 + i)).weekday() < 5:
            n += 1
    return n


def last_weekdays(as_of: dt.date, n: int = 5) -> list[dt.date]:
    """The ``n`` latest Monday-Friday dates on or before ``as_of``."""
    out, d = [], as_of
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d -= dt.timedelta(days=1)
    return out


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def staff_hours_per_day(hours: DataFrame, start, end) -> DataFrame:
    """Presence hours per staff member in [start, end], divided by the weekdays
    in that range (weekend hours still count)."""
    start, end = _date(start), _date(end)
    wd = weekdays_between(start, end)
    counted = (
        hours.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    return counted.select(
        "staff_id",
        "hours",
        F.lit(wd).cast("int").alias("weekdays"),
        F.try_divide(F.col("hours").cast("double"), F.lit(wd).cast("double")).alias("hours_per_day")
        if wd
        else F.lit(None).cast("double").alias("hours_per_day"),
    )


def staff_hours_last_weekdays(hours: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Presence hours per staff member on each of the last ``n`` weekdays up to ``as_of``."""
    days = last_weekdays(_date(as_of), n)
    return (
        hours.filter(F.col("day").isin(days))
        .groupBy("staff_id", "day")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def presence_without_assignment(presence: DataFrame, dedup: DataFrame) -> DataFrame:
    """Clean presence at facilities where the staff member holds no active
    assignment, per (staff, facility): audits and first and last time seen."""
    ev = presence.filter(F.col("is_clean") & F.col("facility_id").isNotNull())
    per_pair = ev.groupBy("staff_id", "facility_id").agg(
        F.count_distinct("audit_id").alias("audits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    active = dedup.filter(F.col("is_active") == F.lit(True)).select(
        F.col("staff_id").alias("__s"), F.col("facility_id").alias("__f")
    )
    cond = (F.col("staff_id") == F.col("__s")) & (F.col("facility_id") == F.col("__f"))
    return per_pair.join(active, cond, "left_anti")


def distinct_audits(presence: DataFrame) -> DataFrame:
    """One row per audit id (repeated deliveries of an audit are equal rows)."""
    return presence.dropDuplicates(["audit_id"])


def presence_clean_share(presence: DataFrame) -> DataFrame:
    """Weekly share of audits that passed, per facility (weeks start Monday, UTC)."""
    a = distinct_audits(presence.select("audit_id", "facility_id", "ts", "is_clean"))
    return (
        a.groupBy("facility_id", week_start_monday("ts").alias("week"))
        .agg(F.count(F.lit(1)).alias("audits"), F.count_if(F.col("is_clean") == F.lit(True)).alias("clean"))
        .withColumn("share", F.col("clean") / F.col("audits"))
    )


def late_arrivals(audits: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per facility and UTC day of the event: events, late arrivals (recorded
    more than ``late_hours`` after the event) and the largest delay."""
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("recorded_at"))
    late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recorded_at")) > late_hours * 3600 * 1_000_000
    return audits.groupBy("facility_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def _joined_spans(spans: DataFrame, keys: list[str], max_gap: dt.timedelta) -> DataFrame:
    """Spans (shift_start, shift_end, audits) that follow each other within less than ``max_gap``, put together per key.

    Spans of one key must not overlap; several may be equal."""
    in_order = Window.partitionBy(*keys).orderBy("shift_start", "shift_end")
    gap = F.timestamp_diff("MICROSECOND", F.lag("shift_end").over(in_order), F.col("shift_start"))
    starts = F.when(gap < max_gap // dt.timedelta(microseconds=1), 0).otherwise(1)
    numbered = spans.withColumn("__starts", starts).withColumn("__shift", F.sum("__starts").over(in_order))
    return numbered.groupBy(*keys, "__shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("audits").alias("audits")
    ).drop("__shift")


def shifts_within_days(audits: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Spans of clean audits per staff member, facility and UTC day; ``audits`` has each audit once."""
    moments = audits.select("staff_id", "facility_id", F.to_date("ts").alias("day"), F.col("ts").alias("shift_start"), F.col("ts").alias("shift_end"), F.lit(1).alias("audits"))
    return _joined_spans(moments, ["staff_id", "facility_id", "day"], max_gap)


def shifts(daily: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Shifts per staff member and facility from the spans within days.

    No task holds more than a few spans for each day of a staff member, however many audits there are."""
    return _joined_spans(daily.drop("day"), ["staff_id", "facility_id"], max_gap)


def presence_hourly(spark: SparkSession, presence: DataFrame, locations: DataFrame) -> DataFrame:
    """Audits and clean audits per staff member, facility and site-local hour; repeated events count once."""
    events = presence.select("audit_id", "staff_id", "facility_id", "ts", "is_clean")
    located = events.join(facility_zones(spark, locations), "facility_id")
    local = F.convert_timezone(F.lit("UTC"), F.col("tz"), F.col("ts"))
    clean = F.when(F.col("is_clean"), F.col("audit_id"))
    return located.groupBy("staff_id", "facility_id", F.to_date(local).alias("day"), F.hour(local).alias("hour")).agg(
        F.count_distinct("audit_id").alias("audits"), F.count_distinct(clean).alias("clean_audits")
    )


def facility_coverage(spark: SparkSession, current: DataFrame, presence: DataFrame, locations: DataFrame) -> DataFrame:
    """Patients in the current census and staff with clean audits in working hours, per facility and day.

    Facilities without a known time zone have no local day and are left out."""
    hourly = presence_hourly(spark, presence.filter("is_clean"), locations)
    working = hourly.filter((F.col("hour") >= WORK_START_HOUR) & (F.col("hour") < WORK_END_HOUR))
    there = working.groupBy("facility_id", "day").agg(F.count_distinct("staff_id").alias("staff_present"))
    patients = current.filter("datedoc IS NOT NULL AND episode_id IS NOT NULL").groupBy(
        F.col("location_id").alias("facility_id"), F.col("datedoc").alias("day")
    ).agg(F.count_distinct("episode_id").alias("patients"))
    named = best_per_key(
        locations.select(F.col("id").alias("facility_id"), F.col("name").alias("location_name"), "tz").filter(F.col("tz").isin(known_zones(spark))),
        ["facility_id"], [F.col("tz").asc(), F.col("location_name").asc_nulls_last()],
    ).drop("tz")
    both = patients.join(there, ["facility_id", "day"], "full").na.fill(0, ["patients", "staff_present"]).join(named, "facility_id")
    return both.filter("patients > 0 OR staff_present > 0").select(
        "facility_id", "day", "location_name", "patients", "staff_present",
        F.try_divide(F.col("patients").cast("double"), F.col("staff_present").cast("double")).alias("patients_per_staff"),
    )


def scorecard(history: DataFrame, census: DataFrame, hours: DataFrame) -> DataFrame:
    """Episodes, patient-days and presence hours per staff member of the dimension and month."""
    staff = best_per_key(history.filter("valid_to IS NULL"), ["staff_id"], [F.col("valid_from").desc_nulls_last()])
    days = census.select("staff_id", "episode_id", "datedoc").dropna().distinct()
    load = days.groupBy("staff_id", F.trunc("datedoc", "month").alias("month")).agg(F.count_distinct("episode_id").alias("episodes"), F.count("*").alias("patient_days"))
    # The same hour at two facilities is one hour of presence.
    worked = hours.groupBy("staff_id", F.trunc("day", "month").alias("month")).agg(F.count_distinct("day", "hour").alias("hours"))
    both = load.join(worked, ["staff_id", "month"], "full").na.fill(0, ["episodes", "patient_days", "hours"])
    weekdays = F.size(F.filter(F.sequence("month", F.last_day("month")), lambda d: F.weekday(d) < 5))
    return both.join(staff.select("staff_id", "name", "title", "primary_facility_id"), "staff_id").select(
        "staff_id", "month", "name", "title", "primary_facility_id", "episodes", "patient_days", "hours",
        (F.col("hours") / weekdays).alias("hours_per_day"),
    )
