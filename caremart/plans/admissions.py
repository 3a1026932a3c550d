"""Admissions: staging, the admissions fact, its legacy report and audits.

The fact answers "what is the latest real discharge of each episode, where,
and who pays?".  Every filter and the ranking use admission columns only, so
the plan filters admissions and keeps one row per episode *before* it joins:
census is reduced to one payer/counsellor row per episode and locations to one
name per id.  Joining first and deduplicating afterwards (the way the view
chain reads) would multiply each episode by its census days only to throw all
but one row away.  The result is one of the rows the unreduced form allows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.columns import month_start
from caremart.operators.joins import left_join_non_null, lookup_left
from caremart.operators.rows import (
    best_per_key,
    flag_not_set_drop_null,
    flag_not_set_keep_null,
    not_contains_ci,
    not_equal,
    not_null,
)
from caremart.sources.tables import strip_suffix

# The twelve admission fields the staging layer keeps, in output order.
ADMISSION_FIELDS = [
    "id", "episode_id", "mrn", "program", "fname", "lname",
    "datedischarge", "dctype", "dcreason", "location_id", "eie", "updated_at",
]

FACT_COLUMNS = [
    "episode_id", "mrn", "location_name", "program", "fname", "lname",
    "datedischarge", "dctype", "dcreason", "payor", "pricouns",
]

ENRICHED_COLUMNS = [
    "episode_id", "mrn", "location_name", "payor", "pricouns", "program",
    "fname", "lname", "datedischarge", "dctype", "dcreason", "eie",
]

# Report-style names of the legacy form, from fact column to report column.
LEGACY_NAMES = {
    "episode_id": "episode_id", "mrn": "mrn", "location_name": "facility", "program": "program",
    "fname": "first_name", "lname": "last_name", "datedischarge": "discharge_date",
    "dctype": "discharge_type", "dcreason": "discharge_reason", "payor": "payor", "pricouns": "clinician",
}

TEST_NAME = "test"
TRANSFER = "Transfer"


def stage_admissions(raw: DataFrame) -> DataFrame:
    """The twelve admission fields without the table suffix; values untouched."""
    return strip_suffix(raw, "admissions", ADMISSION_FIELDS)


def stage_census(raw: DataFrame) -> DataFrame:
    """All census fields without the table suffix; the loader key keeps its name."""
    return strip_suffix(raw, "census")


def stage_locations(raw: DataFrame) -> DataFrame:
    """All location fields without the table suffix; the loader key keeps its name."""
    return strip_suffix(raw, "locations")


# --- the rules of the fact -------------------------------------------------


def real_discharge_filter(legacy: bool = False) -> Column:
    """Rows the fact keeps: a first name, no test patient, a discharge type
    other than an exact 'Transfer', and no error flag.  The current form keeps
    a NULL error flag; the legacy form drops it."""
    pred = (
        not_null("fname")
        & not_contains_ci(["fname", "lname"], TEST_NAME)
        & not_equal("dctype", TRANSFER)
    )
    return pred & (flag_not_set_drop_null("eie") if legacy else flag_not_set_keep_null("eie"))


def latest_discharge_order() -> list[Column]:
    """Latest discharge first, an open stay (NULL date) counting as latest;
    ties go to the largest admission id."""
    return [F.col("datedischarge").desc_nulls_first(), F.col("id").desc_nulls_last()]


def census_pick_order() -> list[Column]:
    """Which census row lends an episode its payer and counsellor: the latest
    census day, then the smallest payer and counsellor."""
    return [
        F.col("datedoc").desc_nulls_last(),
        F.col("payor").asc_nulls_last(),
        F.col("pricouns").asc_nulls_last(),
    ]


def location_names(locations: DataFrame) -> DataFrame:
    """One name per location id (the smallest, should an id repeat)."""
    return best_per_key(
        locations.select("id", "name").filter(F.col("id").isNotNull()), ["id"], [F.col("name").asc_nulls_last()]
    )


def census_payor_per_episode(census: DataFrame) -> DataFrame:
    """One (payor, pricouns) row per non-NULL episode."""
    c = census.select("episode_id", "datedoc", "payor", "pricouns").filter(F.col("episode_id").isNotNull())
    return best_per_key(c, ["episode_id"], census_pick_order()).select("episode_id", "payor", "pricouns")


def _attach_location_and_census(adm: DataFrame, locations: DataFrame, census: DataFrame) -> DataFrame:
    """Census first: both sides are already partitioned on the episode by
    their top-1 windows, so that join needs no further shuffle; the facility
    name is a lookup on a tiny table afterwards."""
    cen = census_payor_per_episode(census).withColumnRenamed("episode_id", "__cep")
    with_cen = adm.join(cen, F.col("episode_id") == F.col("__cep"), "left").drop("__cep")
    return lookup_left(with_cen, location_names(locations), "location_id", "id", {"name": "location_name"})


def latest_discharges(adm: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of the admissions fact with facility names but without payer and
    counsellor, for reports that use neither; the census is not read."""
    latest = best_per_key(adm.filter(real_discharge_filter()), ["episode_id"], latest_discharge_order())
    return lookup_left(latest, location_names(locations), "location_id", "id", {"name": "location_name"})


def admissions_fact(adm: DataFrame, locations: DataFrame, census: DataFrame, legacy: bool = False) -> DataFrame:
    """The admissions fact from staged admissions, locations and census.

    Filter, then keep the latest discharge per episode (all NULL episodes form
    one group), then attach the facility name and one census payer and
    counsellor.
    """
    kept = adm.filter(real_discharge_filter(legacy))
    latest = best_per_key(kept, ["episode_id"], latest_discharge_order())
    return _attach_location_and_census(latest, locations, census).select(*FACT_COLUMNS)


def legacy_admissions_report(adm: DataFrame, locations: DataFrame, census: DataFrame) -> DataFrame:
    """The older report form: the fact's plan with the stricter error-flag
    filter, under report column names."""
    fact = admissions_fact(adm, locations, census, legacy=True)
    return fact.select(*[F.col(k).alias(v) for k, v in LEGACY_NAMES.items()])


def admissions_enriched(adm: DataFrame, locations: DataFrame, census: DataFrame) -> DataFrame:
    """Every admission row with its facility name and each matching census
    payer and counsellor.  Unfiltered; the census fan-out is kept."""
    with_loc = lookup_left(adm, location_names(locations), "location_id", "id", {"name": "location_name"})
    cen = census.select(F.col("episode_id").alias("__cep"), "payor", "pricouns")
    joined = left_join_non_null(with_loc, cen, "episode_id", "__cep")
    return joined.select(*ENRICHED_COLUMNS)


def latest_discharge_per_episode(adm: DataFrame) -> DataFrame:
    """Per episode, the latest discharge date over all its rows (NULL when any
    row is still open), one id carrying it, and the raw row count.

    Written as one aggregation: the maximum of (open, date, id) picks the row,
    and partial aggregation collapses each episode before the shuffle.
    """
    pick = F.max(F.struct(F.col("datedischarge").isNull().alias("open"), F.col("datedischarge").alias("d"), F.col("id")))
    agg = adm.groupBy("episode_id").agg(pick.alias("p"), F.count(F.lit(1)).alias("admission_rows"))
    return agg.select(
        "episode_id",
        F.col("p.id").alias("id"),
        F.when(F.col("p.open"), F.lit(None).cast("date")).otherwise(F.col("p.d")).alias("datedischarge"),
        "admission_rows",
    )


def filter_rule(adm: DataFrame) -> Column:
    """The first fact rule a raw admission row fails, or 'kept'."""
    test_name = (
        F.lower(F.col("fname")).contains(TEST_NAME)
        | F.lower(F.col("lname")).contains(TEST_NAME)
        | F.col("lname").isNull()
    )
    return (
        F.when(F.col("fname").isNull(), F.lit("missing_first_name"))
        .when(F.coalesce(test_name, F.lit(True)), F.lit("test_name"))
        .when(F.col("dctype").isNull() | (F.col("dctype") == TRANSFER), F.lit("transfer_or_no_type"))
        .when(F.col("eie") == 1, F.lit("entered_in_error"))
        .otherwise(F.lit("kept"))
    )


def admissions_filter_audit(adm: DataFrame) -> DataFrame:
    """Per facility id, how many raw rows each fact rule removes and how many pass."""
    return (
        adm.select("location_id", filter_rule(adm).alias("rule"))
        .groupBy("location_id", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def discharges_by_location_month(fact: DataFrame) -> DataFrame:
    """Monthly discharge counts per facility and discharge type from the fact."""
    return (
        fact.select("location_name", month_start("datedischarge").alias("month"), "dctype")
        .groupBy("location_name", "month", "dctype")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )


def chart_audit_sample(fact: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """A uniform sample without replacement of min(k, n) fact rows per facility.

    Each row gets a pseudo-random rank from a hash of its episode id and the
    seed, so the same seed and input give the same sample however the data is
    partitioned; the per-facility top-k runs as a partial group limit before
    the shuffle.
    """
    from pyspark.sql import Window

    key = F.xxhash64(F.col("episode_id"), F.lit(seed))
    w = Window.partitionBy("location_name").orderBy(key, F.col("episode_id").asc_nulls_last())
    return (
        fact.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") <= k)
        .select("episode_id", "mrn", "location_name", "datedischarge", "dctype")
    )


def unknown_locations(adm: DataFrame, census: DataFrame, locations: DataFrame) -> DataFrame:
    """Admission and census rows whose facility id matches no location, counted per id.

    Each source is counted per id first, so only one row per id reaches the
    anti join."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("location_id")
            .filter(F.col("location_id").isNotNull())
            .groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source_table"), "location_id", "rows")
        )

    both = counted(adm, "table_admissions").unionByName(counted(census, "table_census"))
    known = locations.select(F.col("id").alias("__id")).filter(F.col("__id").isNotNull())
    return both.join(known, F.col("location_id") == F.col("__id"), "left_anti")


def open_episodes_without_census(adm: DataFrame, census: DataFrame, as_of) -> DataFrame:
    """Admitted episodes (some row with no discharge date) with no census day
    in the 14 days up to ``as_of``; with the latest census day they ever had."""
    as_of_d = F.lit(as_of).cast("date")
    open_eps = (
        adm.filter(F.col("episode_id").isNotNull() & F.col("datedischarge").isNull())
        .select("episode_id")
        .distinct()
    )
    cen = (
        census.filter(F.col("episode_id").isNotNull())
        .groupBy("episode_id")
        .agg(
            F.max("datedoc").alias("last_census_day"),
            F.max(
                (F.col("datedoc") >= F.date_sub(as_of_d, 13)) & (F.col("datedoc") <= as_of_d)
            ).alias("recent"),
        )
    )
    return (
        open_eps.join(cen, "episode_id", "left")
        .filter(~F.coalesce(F.col("recent"), F.lit(False)))
        .select("episode_id", "last_census_day")
    )


def masking_keys(spark: SparkSession, secret: str) -> DataFrame:
    """One row with the inner and outer key that HMAC-SHA-256 derives from a secret."""
    block = secret.encode() if len(secret.encode()) <= 64 else hashlib.sha256(secret.encode()).digest()
    inner, outer = (bytearray(b ^ pad for b in block.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    return spark.createDataFrame([(inner, outer)], "inner binary, outer binary")


def masked_admissions(adm: DataFrame, keys: DataFrame, min_patients: int = 10) -> DataFrame:
    """Admissions with a keyed code for the patient record number and without names.

    The code is an HMAC-SHA-256 under ``keys``: nobody without the secret can work
    it out for a known number.  The keys enter as scalar subqueries, not as
    constants, because plans are logged.  A discharge reason is free text that may name a patient, so
    it stays only where at least ``min_patients`` patients share it word for word."""
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()
    digest = F.unhex(F.sha2(F.concat(inner, F.col("mrn").cast("binary")), 256))
    shared = adm.filter("dcreason IS NOT NULL").groupBy("dcreason").agg(F.count_distinct("mrn").alias("patients"))
    shared = shared.filter(F.col("patients") >= min_patients).select(F.col("dcreason").alias("__reason"))
    return adm.join(shared, F.col("dcreason") == F.col("__reason"), "left").select(
        "id", "episode_id", F.sha2(F.concat(outer, digest), 256).alias("patient_key"), "program", "datedischarge", "dctype",
        F.col("__reason").alias("dcreason"), "location_id", "eie", "updated_at",
    )
