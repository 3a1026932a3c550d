"""A live watch over open stays whose daily census stops.

The clock is the newest census day that has arrived, so a backlog, a pause and
a restart all count days alike.  Each episode keeps its last census day in the
stream's state and a timer for the day on which its silence becomes an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caremart.plans import admissions as adm
from caremart.sources.tables import scratch_path, strip_suffix, table_path
from caremart.streaming.jobs import arriving_files, prefer_rocksdb_state
from caremart.streaming.upsert_log import UpsertLog

SILENT_DAYS = 14
#: Spark leaves out rows that are older than its watermark.  The watermark stays
#: this far behind the newest census day, and timers are set back by as much.
LATEST_ARRIVAL = dt.timedelta(days=7300)

ALERT_SCHEMA = "episode_id bigint, last_census_day date, alert_day date"
_WATCH_SCHEMA = "last_day int, open_since int, alert_day int"
_DAY_MS = 86_400_000
_BEHIND_MS = LATEST_ARRIVAL.days * _DAY_MS


def _date(day: int | None) -> dt.date | None:
    return None if day is None else dt.date(1970, 1, 1) + dt.timedelta(days=day)


def _latest(known: int | None, days: pd.Series) -> int | None:
    found = days.max()
    return known if pd.isna(found) else int(found) if known is None else max(known, int(found))


def silence_updates(admissions: DataFrame, census: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row each time an episode's alert begins, changes or ends (``alert_day`` NULL).

    An episode is open when an admission row of it has no discharge date.  Its
    silence counts from its last census day or, without any, from the day on which
    its newest open admission row was updated."""

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_day, open_since, alerted = state.get if state.exists else (None, None, None)
        told = (last_day, alerted) if alerted is not None else None
        for rows in frames:
            last_day = _latest(last_day, rows["census_day"])
            open_since = _latest(open_since, rows["open_day"])
        alert_day = None
        if open_since is not None:
            due = (open_since if last_day is None else last_day) + silent_days
            now = state.getCurrentWatermarkMs()
            if now + _BEHIND_MS >= due * _DAY_MS:
                alert_day = due
            else:
                state.setTimeoutTimestamp(max(due * _DAY_MS - _BEHIND_MS - 1, now + 1))
        state.update((last_day, open_since, alert_day))
        if told != ((last_day, alert_day) if alert_day is not None else None):
            yield pd.DataFrame({"episode_id": [key[0]], "last_census_day": [_date(last_day)], "alert_day": [_date(alert_day)]})

    opened = admissions.filter("episode_id IS NOT NULL AND datedischarge IS NULL").select(
        "episode_id", F.lit(None).cast("int").alias("census_day"), F.unix_date(F.to_date("updated_at")).alias("open_day"))
    days = census.filter("episode_id IS NOT NULL AND datedoc IS NOT NULL").select(
        "episode_id", F.unix_date("datedoc").alias("census_day"), F.lit(None).cast("int").alias("open_day"))
    # Admission rows have no census day: they are never late and leave the clock alone.
    clock = F.timestamp_seconds(F.col("census_day").cast("bigint") * 86_400)
    rows = opened.unionByName(days).withColumn("clock", clock).withWatermark("clock", f"{LATEST_ARRIVAL.days} days")
    return rows.groupBy("episode_id").applyInPandasWithState(
        watch, ALERT_SCHEMA, _WATCH_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)


def run_silent_stays_stream(spark: SparkSession, admissions_path: str, census_path: str, checkpoint: str, out_root: str,
                            silent_days: int = SILENT_DAYS, files_per_batch: int | None = None) -> DataFrame:
    """Take in every file that has arrived and return the alerts that still stand.

    The log under ``out_root`` gets each alert once, in the batch that raises it."""
    a = adm.stage_admissions(arriving_files(spark, admissions_path, files_per_batch))
    c = strip_suffix(arriving_files(spark, census_path, files_per_batch), "census", ["episode_id", "datedoc"])
    log = UpsertLog(out_root, ["episode_id"])
    prefer_rocksdb_state(spark)
    writer = silence_updates(a, c, silent_days).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer.foreachBatch(log.write_batch).trigger(availableNow=True).start().awaitTermination()
    return log.current(spark, ALERT_SCHEMA).filter("alert_day IS NOT NULL")


def silent_stays_stream(spark: SparkSession, base_dir: str, root: str | None = None, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Open stays that have had no census day for ``silent_days`` days, from the admission and census streams.

    A run with the ``root`` of an earlier one goes on where that stopped."""
    root = root or scratch_path(spark, "silent_stays_stream")
    return run_silent_stays_stream(spark, table_path(base_dir, "table_admissions"), table_path(base_dir, "table_census"),
                                   f"{root}/checkpoint", f"{root}/alerts", silent_days)
