"""Row filters and per-key selection.

The filters keep SQL's three-valued logic on purpose: a predicate that is NULL
drops the row, exactly as a ``WHERE`` clause would.  ``best_per_key`` is the one
deduplication primitive of the project: a ``row_number`` window filtered to
the first row, which Catalyst turns into a partial ``WindowGroupLimit`` before
the shuffle, so a key with a huge share of the rows is cut down to one row per
map partition before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_null(col: str) -> Column:
    """Keeps rows where the column is set; an empty string passes."""
    return F.col(col).isNotNull()


def not_contains_ci(cols: Sequence[str], needle: str) -> Column:
    """Keeps rows where no column contains ``needle`` in any case.

    A NULL value makes the predicate NULL, which drops the row."""
    pred = None
    for c in cols:
        p = ~F.lower(F.col(c)).contains(needle.lower())
        pred = p if pred is None else (pred & p)
    return pred


def not_equal(col: str, value) -> Column:
    """Plain ``<>``: drops the value and, through NULL logic, NULL too."""
    return F.col(col) != F.lit(value)


def flag_not_set_keep_null(col: str) -> Column:
    """Drops rows flagged 1; a NULL flag counts as 0 and is kept."""
    return F.coalesce(F.col(col).cast("int"), F.lit(0)) != 1


def flag_not_set_drop_null(col: str) -> Column:
    """Drops rows flagged 1 and rows whose flag is NULL."""
    return F.col(col).cast("int") != 1


def is_true(col: str) -> Column:
    """Keeps true; drops false and NULL."""
    return F.col(col) == F.lit(True)


def open_versions(col: str = "valid_to") -> Column:
    """History rows with no end time are the current versions."""
    return F.col(col).isNull()


def in_list_ci(col: str, values: Sequence[str]) -> Column:
    """Case-insensitive list membership."""
    return F.upper(F.col(col)).isin([v.upper() for v in values])


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form one group.

    ``order`` must state NULL placement for every column (``desc_nulls_last``
    and the like) because the choice depends on it.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates (NULL equal to NULL) collapse to one row."""
    return df.dropDuplicates()
