"""Streaming forms of the admissions fact and the presence reports.

Each job reads its raw tables with ``readStream`` (any number of files,
arriving in any batches), keeps its running state in Structured Streaming's
state store under a checkpoint folder, and upserts the rows a micro-batch
changed through ``foreachBatch`` into an ``UpsertLog``.  Stopping and
restarting with the same checkpoint folder resumes where the last committed
batch ended; a replayed batch overwrites its own output, so nothing is lost or
counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.plans import admissions as adm
from caremart.plans import presence as pres
from caremart.sources.tables import read_raw, scratch_path, strip_suffix, table_path
from caremart.sources import fs
from caremart.streaming.upsert_log import UpsertLog


#: A first start reads a long history in batches of so many files.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int | None) -> DataFrame:
    """A file stream over ``path``: a folder whose files arrive over time, or
    a single Parquet file (read as a stream of one file)."""
    reader = spark.readStream.schema(like.schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if fs.is_file(spark, path):
        # A file source treats a plain path as its partition root, which must
        # be a folder; a one-file glob lets the parent folder be the root.
        path = path.rstrip("/")
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def arriving_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path`` with the columns of the files that are there now."""
    return _stream(spark, path, spark.read.parquet(path), files_per_batch)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, not the executor heap)
    unless the session already names a provider.  The provider is recorded in
    the checkpoint, so a restarted query keeps the one it started with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(query_builder, checkpoint: str, log: UpsertLog, trigger_once: bool = True):
    prefer_rocksdb_state(query_builder.sparkSession)
    writer = query_builder.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(log.write_batch)
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


# --- admissions fact -------------------------------------------------------

FACT_SCHEMA = (
    "episode_id bigint, mrn string, location_name string, program string, fname string, lname string, "
    "datedischarge date, dctype string, dcreason string, payor string, pricouns string"
)


def _admission_pick() -> Column:
    """The best kept admission row of an episode as the maximum of a struct
    whose leading fields carry the fact's order (open stay first, then latest
    date, then largest id)."""
    return F.struct(
        F.col("datedischarge").isNull().alias("k_open"),
        F.col("datedischarge").alias("k_date"),
        F.col("id").alias("k_id"),
        *[F.col(c) for c in ["mrn", "location_name", "program", "fname", "lname", "datedischarge", "dctype", "dcreason"]],
    )


def _census_pick() -> Column:
    """The census row lending payer and counsellor, as the minimum of a struct
    in the batch fact's order: latest day (NULL last), then smallest payer and
    counsellor (NULL last)."""
    return F.struct(
        F.col("datedoc").isNull().alias("k0"),
        (-F.unix_date(F.col("datedoc"))).alias("k1"),
        F.col("payor").isNull().alias("k2"),
        F.col("payor").alias("k3"),
        F.col("pricouns").isNull().alias("k4"),
        F.col("pricouns").alias("k5"),
    )


def admissions_fact_updates(adm_stream: DataFrame, census_stream: DataFrame, locations: DataFrame) -> DataFrame:
    """A streaming aggregation with one state row per episode: the best kept
    admission and the census pick so far.  Admission and census rows are
    unioned into one stream so a late row on either side updates the same
    episode."""
    names = adm.location_names(locations)
    kept = adm_stream.filter(adm.real_discharge_filter(legacy=False))
    kept = kept.join(names.withColumnRenamed("id", "__lid").withColumnRenamed("name", "location_name"),
                     F.col("location_id") == F.col("__lid"), "left")
    a = kept.select(
        "episode_id",
        _admission_pick().alias("a"),
        F.lit(None).cast(_census_pick_type()).alias("c"),
    )
    c = census_stream.filter(F.col("episode_id").isNotNull()).select(
        "episode_id",
        F.lit(None).cast(_admission_pick_type()).alias("a"),
        _census_pick().alias("c"),
    )
    both = a.unionByName(c)
    agg = both.groupBy("episode_id").agg(F.max("a").alias("a"), F.min("c").alias("c"))
    return agg.filter(F.col("a").isNotNull()).select(
        "episode_id", "a.mrn", "a.location_name", "a.program", "a.fname", "a.lname", "a.datedischarge",
        "a.dctype", "a.dcreason", F.col("c.k3").alias("payor"), F.col("c.k5").alias("pricouns"),
    )


def _admission_pick_type() -> str:
    return ("struct<k_open:boolean,k_date:date,k_id:bigint,mrn:string,location_name:string,program:string,"
            "fname:string,lname:string,datedischarge:date,dctype:string,dcreason:string>")


def _census_pick_type() -> str:
    return "struct<k0:boolean,k1:int,k2:boolean,k3:string,k4:boolean,k5:string>"


def run_admissions_fact_stream(spark: SparkSession, admissions_path: str, census_path: str, locations: DataFrame,
                               checkpoint: str, out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every admission and census file that has arrived, upsert the
    changed episodes, and return the current fact."""
    like_a = spark.read.parquet(admissions_path)
    like_c = spark.read.parquet(census_path)
    a = adm.stage_admissions(_stream(spark, admissions_path, like_a, files_per_batch))
    c = strip_suffix(_stream(spark, census_path, like_c, files_per_batch), "census",
                     ["episode_id", "datedoc", "payor", "pricouns"])
    log = UpsertLog(out_root, ["episode_id"])
    _run(admissions_fact_updates(a, c, locations), checkpoint, log)
    return log.current(spark, FACT_SCHEMA)


def admissions_fact_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The admissions fact kept current from the admission and census streams.

    A run with the ``root`` of an earlier one goes on where that stopped."""
    root = root or scratch_path(spark, "admissions_fact_stream")
    return run_admissions_fact_stream(
        spark,
        table_path(base_dir, "table_admissions"),
        table_path(base_dir, "table_census"),
        adm.stage_locations(read_raw(spark, base_dir, "locations")),
        f"{root}/checkpoint",
        f"{root}/fact",
    )


# --- presence --------------------------------------------------------------

HOURS_SCHEMA = "staff_id bigint, day date, hour int"
AUDIT_SCHEMA = "audit_id bigint, facility_id bigint, ts timestamp_ntz, recorded_at timestamp_ntz"


def _append(updates: DataFrame, checkpoint: str, log: UpsertLog) -> None:
    """Store every new row under its key.  The log keeps one row for each key, so
    the stream holds no state, and no row is ever too late to count."""
    writer = updates.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch: log.write_batch(df.dropDuplicates(log.keys), batch))
    writer.trigger(availableNow=True).start().awaitTermination()


def presence_hour_updates(spark: SparkSession, presence_stream: DataFrame, locations: DataFrame) -> DataFrame:
    """Site-local presence hours of the arriving clean audits."""
    ev = presence_stream.filter(F.col("is_clean") & F.col("facility_id").isNotNull())
    located = ev.join(pres.facility_zones(spark, locations), "facility_id")
    local = F.convert_timezone(F.lit("UTC"), F.col("tz"), F.col("ts"))
    hours = located.select("staff_id", F.to_date(local).alias("day"), F.hour(local).alias("hour"))
    return hours.filter((F.col("hour") >= pres.WORK_START_HOUR) & (F.col("hour") < pres.WORK_END_HOUR))


def run_presence_hours_stream(spark: SparkSession, presence_path: str, locations: DataFrame, checkpoint: str,
                              out_root: str, files_per_batch: int | None = None) -> DataFrame:
    like = spark.read.parquet(presence_path)
    s = _stream(spark, presence_path, like, files_per_batch)
    log = UpsertLog(out_root, ["staff_id", "day", "hour"])
    _append(presence_hour_updates(spark, s, locations), checkpoint, log)
    hours = log.current(spark, HOURS_SCHEMA)
    return hours.groupBy("staff_id", "day").agg(F.count(F.lit(1)).alias("hours"))


def presence_hours_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running clean presence hours per staff member and local day.

    A run with the ``root`` of an earlier one goes on where that stopped."""
    root = root or scratch_path(spark, "presence_hours_stream")
    return run_presence_hours_stream(
        spark,
        table_path(base_dir, "staff_presence"),
        adm.stage_locations(read_raw(spark, base_dir, "locations")),
        f"{root}/checkpoint",
        f"{root}/hours",
    )


def run_late_arrivals_stream(spark: SparkSession, presence_path: str, checkpoint: str, out_root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Store each audit once under its id, then count late ones over all audits so far."""
    like = spark.read.parquet(presence_path)
    s = _stream(spark, presence_path, like, files_per_batch)
    log = UpsertLog(out_root, ["audit_id"])
    _append(s.select("audit_id", "facility_id", "ts", "recorded_at"), checkpoint, log)
    return pres.late_arrivals(log.current(spark, AUDIT_SCHEMA))


def presence_late_arrivals_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """How many presence audits arrive late, per facility and day.

    A run with the ``root`` of an earlier one goes on where that stopped."""
    root = root or scratch_path(spark, "presence_late_arrivals_stream")
    return run_late_arrivals_stream(spark, table_path(base_dir, "staff_presence"), f"{root}/checkpoint", f"{root}/late")


DAILY_SHIFTS_SCHEMA = (
    "staff_id bigint, facility_id bigint, day date, "
    "spans array<struct<shift_start: timestamp_ntz, shift_end: timestamp_ntz, audits: bigint>>"
)
MAX_GAP = dt.timedelta(hours=4)


def run_presence_shifts_stream(spark: SparkSession, presence_path: str, checkpoint: str, out_root: str,
                               max_gap: dt.timedelta = MAX_GAP, files_per_batch: int | None = None) -> DataFrame:
    """Shifts from every audit that has arrived.

    The stream's state holds each day's clean audits of a staff member at a
    facility.  A batch writes anew only the days whose audits it changed, and
    reading puts neighbouring days together.  So an audit may come any time later
    and still join two shifts, and repeated ones change nothing."""
    like = spark.read.parquet(presence_path)
    clean = _stream(spark, presence_path, like, files_per_batch).filter("is_clean")
    days = clean.groupBy("staff_id", "facility_id", F.to_date("ts").alias("day")).agg(F.collect_set(F.struct("audit_id", "ts")).alias("seen"))
    log = UpsertLog(out_root, ["staff_id", "facility_id", "day"])

    def write(changed: DataFrame, batch: int) -> None:
        audits = changed.select("staff_id", "facility_id", F.inline("seen"))
        spans = pres.shifts_within_days(audits, max_gap).groupBy("staff_id", "facility_id", "day")
        log.write_batch(spans.agg(F.collect_list(F.struct("shift_start", "shift_end", "audits")).alias("spans")), batch)

    prefer_rocksdb_state(spark)
    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer.trigger(availableNow=True).start().awaitTermination()
    daily = log.current(spark, DAILY_SHIFTS_SCHEMA).select("staff_id", "facility_id", F.inline("spans"))
    return pres.shifts(daily, max_gap)


def staff_presence_shifts(spark: SparkSession, base_dir: str, root: str | None = None, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Shifts worked per staff member and facility, from the stream of presence audits.

    A run with the ``root`` of an earlier one goes on where that stopped."""
    root = root or scratch_path(spark, "staff_presence_shifts")
    return run_presence_shifts_stream(spark, table_path(base_dir, "staff_presence"), f"{root}/checkpoint", f"{root}/days", max_gap)
