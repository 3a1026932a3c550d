"""Type-2 history of a keyed table.

A history holds one row per version with ``valid_from`` and ``valid_to``; the
open version of a key has ``valid_to`` NULL.  ``apply_changes`` is pure: it
returns the whole new history as a lazy plan, which the caller writes to a new
location.  Nothing is overwritten in place, so a stopped run is simply rerun
with the same run time and gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.columns import wall_clock
from caremart.operators.rows import open_versions


def _ts(value) -> Column:
    return wall_clock(value)


def open_history(source: DataFrame, run_ts, columns: Sequence[str] | None = None) -> DataFrame:
    """First run: every source row opens a version at the run time."""
    cols = list(columns) if columns else source.columns
    return source.select(
        *cols,
        _ts(run_ts).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def _require(df: DataFrame, guarded: str, bad: Column, message: str) -> DataFrame:
    """Fail the job from inside the plan when ``bad`` holds on any row.

    The check wraps a column the result keeps, so column pruning cannot
    remove it."""
    return df.withColumn(guarded, F.when(bad, F.raise_error(F.lit(message))).otherwise(F.col(guarded)))


def _rows_per_key(key: str) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(F.col(key)))


def apply_changes(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_ts,
) -> DataFrame:
    """Record the source as of ``run_ts`` in the history.

    A new key opens a version.  A key whose open version differs in a tracked
    column (NULL-safely) has it closed at ``run_ts`` and a new one opened.
    Unchanged keys and keys missing from the source keep their open version.
    The source must have unique, non-NULL keys; the history must have at most
    one open version per key; a change must come after the version it closes.
    """
    run = _ts(run_ts)
    out_cols = [key, *tracked, "valid_from", "valid_to"]

    src = source.select(key, *tracked).withColumn("__n", _rows_per_key(key))
    src = _require(src, key, F.col(key).isNull() | (F.col("__n") > 1), "source keys must be unique and not NULL")

    open_rows = history.filter(F.col("valid_to").isNull()).withColumn("__n", _rows_per_key(key))
    open_rows = _require(open_rows, key, F.col("__n") > 1, "history has two open versions of one key")
    closed_rows = history.filter(F.col("valid_to").isNotNull()).select(*out_cols)

    h = open_rows.select(F.col(key).alias("__hk"), *[F.col(c).alias(f"h_{c}") for c in tracked], F.col("valid_from").alias("h_from"))
    s = src.select(F.col(key).alias("__sk"), *[F.col(c).alias(f"s_{c}") for c in tracked])
    j = h.join(s, F.col("__hk") == F.col("__sk"), "full_outer")

    has_h = F.col("__hk").isNotNull()
    has_s = F.col("__sk").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    changed = has_h & has_s & ~same
    j = _require(j, "__hk", changed & (F.col("h_from") >= run), "run time must be later than the version it closes")

    def version(prefix: str, k: str, vfrom: Column, vto: Column) -> Column:
        return F.struct(
            F.col(k).alias(key),
            *[F.col(f"{prefix}_{c}").alias(c) for c in tracked],
            vfrom.alias("valid_from"),
            vto.alias("valid_to"),
        )

    null_ts = F.lit(None).cast("timestamp_ntz")
    keep_open = F.when(has_h & ~changed, version("h", "__hk", F.col("h_from"), null_ts))
    close_old = F.when(changed, version("h", "__hk", F.col("h_from"), run))
    open_new = F.when(has_s & (~has_h | changed), version("s", "__sk", run, null_ts))
    rows = F.filter(F.array(keep_open, close_old, open_new), lambda x: x.isNotNull())
    current = j.select(F.inline(rows)).select(*out_cols)
    return closed_rows.unionByName(current)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(open_versions("valid_to"))
