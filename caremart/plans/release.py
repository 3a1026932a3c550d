"""Admissions for release outside the organisation: groups so coarse that each row could belong to many patients.

All rows start as one group.  A group is cut in two between neighbouring values of
program, facility or discharge date as long as both sides keep enough patients.
How many patients a cut leaves on each side follows from the lowest and highest
value of each patient, so one aggregation finds the cuts of all groups.  Groups
small enough for a task are finished there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.sources.tables import materialize

TRAITS = ["program", "location_id", "datedischarge"]
CODES = ["program_code", "location_id_code", "datedischarge_code"]
#: A group of at most so many distinct (traits, patient) rows is finished in one task.
TASK_ROWS = 200_000


def _coded(rows: DataFrame) -> DataFrame:
    """Each trait's place in its sorted list of values, NULL last."""
    for trait, code in zip(TRAITS, CODES, strict=True):
        places = rows.select(F.col(trait).alias("value")).distinct()
        places = places.withColumn(code, F.row_number().over(Window.orderBy(F.col("value").asc_nulls_last())))
        rows = rows.join(places, F.col(trait).eqNullSafe(F.col("value"))).drop("value")
    return rows


def _cuts(members: DataFrame, k: int) -> DataFrame:
    """For each group that can be cut the most even cut: (group, trait, at), which parts codes up to ``at`` from higher ones."""
    ends = [F.struct(F.lit(t).alias("trait"), F.min(c).alias("low"), F.max(c).alias("high")) for t, c in enumerate(CODES)]
    patients = members.filter("mrn IS NOT NULL").groupBy("group", "mrn").agg(F.array(*ends).alias("ends")).select("group", F.inline("ends"))
    marks = patients.select("group", "trait", F.inline(F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("done")),
        F.struct(F.col("high").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("done")),
    )))
    marks = marks.groupBy("group", "trait", "at").agg(F.sum("begun").alias("begun"), F.sum("done").alias("done"))
    so_far = Window.partitionBy("group", "trait").orderBy("at")
    left, all_ = F.sum("begun").over(so_far), F.sum("begun").over(Window.partitionBy("group", "trait"))
    sides = marks.withColumn("smaller", F.least(left, all_ - F.sum("done").over(so_far))).filter(F.col("smaller") >= k)
    best = sides.groupBy("group").agg(F.max(F.struct("smaller", -F.col("trait"), -F.col("at"))).alias("b"))
    return best.select("group", (-F.col("b")["col2"]).alias("trait"), (-F.col("b")["col3"]).alias("at"))


def _finished(codes: np.ndarray, patient: np.ndarray, k: int) -> np.ndarray:
    """Group number of each row after all cuts that leave k patients on both sides; patient -1 is nobody."""
    out, todo, groups = np.zeros(len(codes), np.int64), [np.arange(len(codes))], 0
    while todo:
        rows = todo.pop()
        known = rows[patient[rows] >= 0]
        best = (k - 1, 0, 0)
        for trait in range(codes.shape[1]):
            order = np.lexsort((codes[known, trait], patient[known]))
            value, own = codes[known, trait][order], patient[known][order]
            change = np.flatnonzero(own[1:] != own[:-1])
            low, high = np.sort(value[np.r_[0, change + 1]]), np.sort(value[np.r_[change, len(value) - 1]])
            at = np.unique(value)
            smaller = np.minimum(np.searchsorted(low, at, "right"), len(high) - np.searchsorted(high, at, "right"))
            if smaller.max() > best[0]:
                best = (smaller.max(), trait, at[smaller.argmax()])
        if best[0] < k:
            out[rows], groups = groups, groups + 1
            continue
        left = codes[rows, best[1]] <= best[2]
        todo += [rows[left], rows[~left]]
    return out


def group_safe(spark: SparkSession, admissions: DataFrame, k: int = 10) -> DataFrame:
    """One row per admission row with the values of its group: at least ``k`` patients, and no finer cut would leave as many."""
    rows = materialize(spark, _coded(admissions.select(*TRAITS, "dctype", "mrn")), "release-rows")
    if rows.agg(F.count_distinct("mrn")).first()[0] < k:
        rows = rows.limit(0)
    open_, done = rows.select(*CODES, "mrn").distinct().withColumn("group", F.lit("")), []
    while True:
        open_ = materialize(spark, open_, "release-groups")
        sizes = open_.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
        large = open_.join(sizes.filter(F.col("n") > TASK_ROWS), "group", "left_semi")
        cuts = materialize(spark, _cuts(large, k), "release-cuts")
        cut = cuts.count()
        # Large groups without a cut stay whole, however many rows they have.
        whole = large.join(cuts, "group", "left_anti")
        done.append(whole.select(*CODES, "group"))
        small = open_.join(sizes.filter(F.col("n") <= TASK_ROWS), "group", "left_semi")
        done.append(_finish(small, k))
        if not cut:
            break
        code = F.element_at(F.array(*CODES), F.col("trait") + 1)
        open_ = large.join(cuts, "group").select(*CODES, "mrn", F.concat("group", F.when(code <= F.col("at"), "0").otherwise("1")).alias("group"))
    cells = done[0]
    for part in done[1:]:
        cells = cells.union(part)
    grouped = rows.join(cells.distinct(), CODES)
    last = F.struct(F.col("datedischarge").isNull(), "datedischarge")
    values = grouped.groupBy("group").agg(
        _in_order("program"), _in_order("location_id"), F.min("datedischarge").alias("discharged_from"),
        F.max(last)["datedischarge"].alias("discharged_to"), F.count_distinct("mrn").alias("patients"),
    )
    return grouped.select("group", "dctype").join(values, "group").select(
        F.col("program").alias("programs"), F.col("location_id").alias("location_ids"), "discharged_from", "discharged_to", "dctype", "patients"
    )


def _in_order(column: str) -> F.Column:
    """The distinct values of a column, ascending, NULL last."""
    found = F.array_sort(F.collect_set(F.struct(F.col(column).isNull(), column)))
    return F.transform(found, lambda v: v[column]).alias(column)


def _finish(small: DataFrame, k: int) -> DataFrame:
    def run(group: pa.Table) -> pa.Table:
        codes = np.stack([group[c].to_numpy() for c in CODES], 1)
        patient = group["mrn"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        numbers = _finished(codes, patient, k)
        names = [f"{group['group'][0].as_py()}.{n}" for n in numbers.tolist()]
        return pa.table({**{c: group[c] for c in CODES}, "group": names})

    return small.groupBy("group").applyInArrow(run, ", ".join(f"{c} int" for c in CODES) + ", group string")
