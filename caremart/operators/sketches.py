"""Frequent items per group in one pass, with mergeable summaries.

Each task reads its rows once and keeps, per group, at most ``k`` counters
(a Misra-Gries summary): counts of a batch are added to the running summary,
and whenever a group holds more than ``k`` items the (k+1)-th largest count is
subtracted from all of them and the non-positive ones are dropped.  Summaries
of different tasks merge the same way after a shuffle on the group, so what a
task ships is bounded by ``k`` per group however skewed or high-cardinality the
items are (free-text values, a facility holding a third of the rows).

Guarantees for a group of n rows: every estimate is at most the true count and
at least the true count minus n/(k+1), and every item whose share exceeds
1/(k+1) keeps a positive estimate.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_PARTS = 64


def _prune(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summaries(group: str, item: str, k: int, schema: pa.Schema):
    def run(batches):
        summary: dict = defaultdict(dict)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            agg = table.group_by([group, item]).aggregate([([], "count_all")])
            for g, it, n in zip(*(agg.column(c).to_pylist() for c in (group, item, "count_all"))):
                counts = summary[g]
                counts[it] = counts.get(it, 0) + n
            for g in list(summary):
                summary[g] = _prune(summary[g], k)
        rows = [(g, it, n) for g, counts in summary.items() for it, n in counts.items()]
        if rows:
            gs, its, ns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gs, schema.field(group).type), pa.array(its, pa.string()), pa.array(ns, pa.int64())],
                schema=schema,
            )

    return run


def frequent_items(df: DataFrame, group: str, item: str, k: int = 100) -> DataFrame:
    """(group, item, n) with n a lower-bound estimate of the item's count in
    its group, for the items the merged summaries keep (at most k per group).
    Rows with a NULL item are ignored; a NULL group is a group."""
    rows = df.select(group, F.col(item).cast("string").alias(item)).filter(F.col(item).isNotNull())
    out_schema = f"{group} {dict(rows.dtypes)[group]}, {item} string, n bigint"
    arrow_schema = pa.schema([
        pa.field(group, pa.int64() if dict(rows.dtypes)[group] == "bigint" else pa.string()),
        pa.field(item, pa.string()),
        pa.field("n", pa.int64()),
    ])
    partial = rows.mapInArrow(_summaries(group, item, k, arrow_schema), out_schema)
    # Merged in parts first, so that the summaries of a large group do not all meet in one task.
    near = partial.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS)))
    return _merged(_merged(near, [group, "_part"], item, k), [group], item, k)


def _merged(summaries: DataFrame, keys: list[str], item: str, k: int) -> DataFrame:
    """Add up the counts of summaries with equal keys and cut each sum back to k items."""
    summed = summaries.groupBy(*keys, item).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys).orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut = F.coalesce(F.nth_value("n", k + 1).over(whole), F.lit(0))
    return summed.withColumn("n", F.col("n") - cut).filter(F.col("n") > 0)
