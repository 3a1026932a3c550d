"""The staff history as past runs stored it.

Every run stores a copy of the whole history, and between runs a log takes each
row that changes.  ``compacted_history`` folds both into one copy, after which old
runs can go.  ``history_as_known`` tells, for each row, from when until when it was
known: with it any past report can be made again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.operators.rows import best_per_key

KEY = ["staff_id", "valid_from"]


def writes(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Every stored row with the time it was written, ``at``, and whether the log holds it."""
    stored = runs.withColumnRenamed("run_ts", "at").withColumn("logged", F.lit(False))
    return stored.unionByName(log.withColumnRenamed("written_at", "at").withColumn("logged", F.lit(True)))


def compacted_history(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Each history row as it was written last; at equal times the log's counts.

    A row that the newest run lacks stays.  ``run_ts`` is the latest time read, so
    that the result can stand among the runs in place of all older ones."""
    both = writes(runs, log)
    latest = both.agg(F.max("at").alias("run_ts"))
    last = best_per_key(both, KEY, [F.col("at").desc(), F.col("logged").desc()])
    return last.select(latest.scalar().alias("run_ts"), *[c for c in runs.columns if c != "run_ts"])


def removable_runs(runs: DataFrame, keep_days: int) -> DataFrame:
    """Run times that lie more than ``keep_days`` before the newest."""
    newest = runs.agg(F.max("run_ts")).scalar()
    return runs.filter(F.col("run_ts") < F.timestamp_add("DAY", F.lit(-keep_days), newest)).select("run_ts").distinct()


def _spans_between_runs(spark: SparkSession, run_times: Sequence[dt.datetime], first: dt.datetime) -> DataFrame:
    """(day, since, next_run) for every day from ``first`` on and every run that falls on it or came last before it.

    There is one row for each run and each day, however large the history is."""
    marks = sorted({first, *run_times})
    rows = []
    for since, until in zip(marks[:-1], marks[1:], strict=True):
        rows += [(since.date() + dt.timedelta(days=k), since, until) for k in range((until.date() - since.date()).days + 1)]
    return spark.createDataFrame(rows, "day date, since timestamp_ntz, next_run timestamp_ntz")


def history_as_known(spark: SparkSession, runs: DataFrame, log: DataFrame) -> DataFrame:
    """Each history row with every longest span of time in which it was known unchanged.

    A row is known from when a run or the log wrote it until either writes it anew
    or a run lacks it.  ``known_to`` is NULL while it is still known.  A write thus
    counts at most until the next run, which is looked up by the day of the write;
    runs that lack a row need no rows of their own."""
    both = writes(runs, log)
    run_times = [r[0] for r in runs.select("run_ts").distinct().collect()]
    first = both.agg(F.min("at")).first()[0]
    values = [c for c in runs.columns if c not in ("run_ts", *KEY)]
    spans = _spans_between_runs(spark, run_times, first) if first else _spans_between_runs(spark, [], dt.datetime(1970, 1, 1))
    found = (F.to_date("at") == F.col("day")) & (F.col("at") >= F.col("since")) & (F.col("at") < F.col("next_run"))
    timed = both.join(spans, found, "left").select(*KEY, F.struct(*values).alias("row"), "at", "logged", "next_run")

    in_order = Window.partitionBy(*KEY).orderBy("at", "logged")
    timed = timed.withColumn("next", F.lead("at").over(in_order))
    timed = timed.filter(~F.col("at").eqNullSafe(F.col("next"))).withColumn("until", F.least("next", "next_run"))
    before = F.lag(F.struct("row", "until")).over(in_order)
    timed = timed.withColumn("before", before)
    goes_on = F.coalesce(F.col("before.until") == F.col("at"), F.lit(False)) & F.col("before.row").eqNullSafe(F.col("row"))
    numbered = timed.withColumn("span", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_order))
    known = numbered.groupBy(*KEY, "span").agg(
        F.first("row").alias("row"), F.min("at").alias("known_from"), F.when(F.count_if(F.col("until").isNull()) == 0, F.max("until")).alias("known_to")
    )
    return known.select(*[F.col("row")[c].alias(c) if c in values else F.col(c) for c in runs.columns if c != "run_ts"], "known_from", "known_to")
