"""Ordered scans per key that stay balanced when one key holds a large share
of the rows.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one
task.  Here rows are instead range-partitioned on (key, order...), so a hot
key's rows are spread over several consecutive partitions.  Each scan runs
inside (key, partition) and then takes a carry from the key's earlier (or
later) partitions: a small table of at most one row per key and partition.
The range-partitioned rows are written to the shared checkpoint area first,
so both halves of the computation see the same partition numbers and a lost
executor does not re-sample the range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.sources.tables import materialize

PID = "__pid"


def range_partitioned(spark: SparkSession, df: DataFrame, key: str, order: Sequence[str], label: str) -> DataFrame:
    """Rows range-partitioned on (key, order...) with their partition number."""
    ranged = df.repartitionByRange(F.col(key), *[F.col(c) for c in order]).withColumn(PID, F.spark_partition_id())
    return materialize(spark, ranged, label)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def running_max(parts: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = maximum of ``value`` over the key's rows up to and including
    this one in ``order``."""
    local_w = Window.partitionBy(key, PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumn("__local", F.max(value).over(local_w))
    per_part = parts.groupBy(key, PID).agg(F.max(value).alias("__pmax"))
    carry_w = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.withColumn("__carry", F.max("__pmax").over(carry_w)).drop("__pmax")
    joined = local.join(carry, [key, PID], "left")
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop("__local", "__carry")


def running_sum(parts: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this
    one in ``order`` (NULLs count as 0)."""
    v = F.coalesce(F.col(value), F.lit(0))
    local_w = Window.partitionBy(key, PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumn("__local", F.sum(v).over(local_w))
    per_part = parts.groupBy(key, PID).agg(F.sum(v).alias("__psum"))
    carry_w = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.withColumn("__carry", F.coalesce(F.sum("__psum").over(carry_w), F.lit(0))).drop("__psum")
    joined = local.join(carry, [key, PID], "left")
    return joined.withColumn(out, F.col("__local") + F.coalesce(F.col("__carry"), F.lit(0))).drop("__local", "__carry")


def previous_row(parts: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], out: str) -> DataFrame:
    """``out`` = struct of ``cols`` of the key's previous row in ``order``
    (NULL for its first row).  ``order`` must be unique within a key."""
    payload = F.struct(*[F.col(c) for c in cols])
    local_w = Window.partitionBy(key, PID).orderBy(*order)
    local = parts.withColumn("__lprev", F.lag(payload).over(local_w))
    last = parts.groupBy(key, PID).agg(F.max_by(payload, _order_struct(order)).alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(key).orderBy(PID))).drop("__last")
    joined = local.join(carry, [key, PID], "left")
    first_in_part = F.row_number().over(local_w) == 1
    return (
        joined.withColumn(out, F.when(first_in_part, F.col("__carry")).otherwise(F.col("__lprev")))
        .drop("__lprev", "__carry")
    )


def next_value(parts: DataFrame, key: str, order: Sequence[str], col: str, out: str) -> DataFrame:
    """``out`` = ``col`` of the key's next row in ``order`` (NULL for its last
    row).  ``order`` must be unique within a key."""
    local_w = Window.partitionBy(key, PID).orderBy(*order)
    local = parts.withColumn("__lnext", F.lead(col).over(local_w))
    first = parts.groupBy(key, PID).agg(F.min_by(F.col(col), _order_struct(order)).alias("__first"))
    carry = first.withColumn("__carry", F.lead("__first").over(Window.partitionBy(key).orderBy(PID))).drop("__first")
    joined = local.join(carry, [key, PID], "left")
    last_in_part = F.row_number().over(Window.partitionBy(key, PID).orderBy(*[F.col(c).desc() for c in order])) == 1
    return (
        joined.withColumn(out, F.when(last_in_part, F.col("__carry")).otherwise(F.col("__lnext")))
        .drop("__lnext", "__carry")
    )
