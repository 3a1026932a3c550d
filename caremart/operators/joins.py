"""Join operators.

None of them forces a broadcast.  The small side of a lookup is reduced to one
row per key first, and the choice between a broadcast hash join and a
sort-merge join is left to Catalyst and adaptive execution, which broadcast
only when the measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and shuffle otherwise.  That keeps every join correct when a lookup grows past
what fits in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.rows import best_per_key


def lookup_left(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    take: dict[str, str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Left join that adds at most one lookup row per input row.

    ``take`` maps lookup columns to output names.  When the lookup may hold
    several rows per key, ``order`` picks one of them before the join, so the
    input never fans out.  NULL keys match nothing.  The reduced lookup is
    small, so adaptive execution broadcasts it; if it is not, its skew-join
    handling splits a hot key's partition on the left side.
    """
    side = lookup.select(F.col(right_key).alias("__lk"), *[F.col(s).alias(d) for s, d in take.items()])
    if order is not None:
        side = best_per_key(side.filter(F.col("__lk").isNotNull()), ["__lk"], order)
    return df.join(side, F.col(left_key) == F.col("__lk"), "left").drop("__lk")


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       extra: Column | None = None) -> DataFrame:
    """Left equi-join in which rows whose key is NULL skip the shuffle.

    A NULL key matches nothing, yet a hash shuffle would send every such row
    to the same task; when many rows lack the key that task holds them all.
    Here they bypass the join and get NULL right-hand columns.  The left side
    is read twice, once per branch, so use this where it is a scan: the
    NULL / NOT NULL filters then push into the Parquet reader.  ``extra``
    adds a non-equality condition (an interval, for example)."""
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    keyed = left.filter(F.col(left_key).isNotNull()).join(right, cond, "left")
    nulls = left.filter(F.col(left_key).isNull())
    for field in right.schema.fields:
        nulls = nulls.withColumn(field.name, F.lit(None).cast(field.dataType))
    return keyed.unionByName(nulls)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    ts: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    history_key: str | None = None,
) -> DataFrame:
    """Attach the history versions valid at each fact's time.

    Intervals are half-open, ``valid_from <= ts < valid_to``, and an open end
    (``valid_to`` NULL) reaches the present.  The join is an equi-join on the
    key with the interval as an extra condition, so Spark still hash
    partitions on the key.  Facts with no valid version keep one row with NULL
    history columns.
    """
    hk = history_key or key
    h = history.withColumnRenamed(hk, "__hk")
    interval = (F.col(valid_from) <= ts) & (F.col(valid_to).isNull() | (ts < F.col(valid_to)))
    return left_join_non_null(facts, h, key, "__hk", interval).drop("__hk")
