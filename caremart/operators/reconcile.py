"""Reconciling an inventory of live objects with what a project expects.

Both sides can be any size: matching is two anti joins on upper-cased keys,
so nothing is pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.columns import concat_key
from caremart.operators.rows import in_list_ci


def exempt_keys(spark: SparkSession, inline_keys: Sequence[str], allowlist: DataFrame | None,
                schema_col: str = "schema_name", name_col: str = "object_name") -> DataFrame:
    """Exempt keys as upper-case ``SCHEMA.NAME``: the inline keys plus one per
    allow-list row (NULL when a part is NULL).  Repeats are kept; white space
    is not trimmed; other allow-list columns are ignored."""
    parts = []
    if inline_keys:
        keys = F.array(*[F.lit(k) for k in inline_keys])
        parts.append(spark.range(1).select(F.explode(keys).alias("key")).select(F.upper("key").alias("key")))
    if allowlist is not None:
        parts.append(allowlist.select(concat_key(schema_col, name_col).alias("key")))
    if not parts:
        return spark.range(0).select(F.lit(None).cast("string").alias("key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_inventory(
    live: DataFrame,
    expected: DataFrame,
    exempt: DataFrame,
    schemas: Sequence[str] | None,
    kinds: Sequence[str],
    schema_suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Live objects in the chosen schemas and kinds that are neither expected
    nor exempt, upper-cased, one row per live row.

    ``live`` has (schema_name, name, kind); ``expected`` has (schema_name,
    name); ``exempt`` has (key).  Schemas are given by name, or, with
    ``schemas`` None, by suffix (every schema ending in ``_<suffix>``).  Kind
    plays no part in matching.
    """
    up = live.select(
        F.upper("schema_name").alias("schema_name"), F.upper("name").alias("name"), F.upper("kind").alias("kind")
    )
    if schemas is not None:
        scope = F.col("schema_name").isin([s.upper() for s in schemas])
    else:
        suffixes = [s.upper() for s in (schema_suffixes or [])]
        scope = F.lit(False)
        for sfx in suffixes:
            scope = scope | F.col("schema_name").endswith("_" + sfx)
    up = up.filter(scope & in_list_ci("kind", kinds))
    exp = expected.select(F.upper("schema_name").alias("__es"), F.upper("name").alias("__en"))
    not_expected = up.join(
        exp, (F.col("schema_name") == F.col("__es")) & (F.col("name") == F.col("__en")), "left_anti"
    )
    ex = exempt.select(F.col("key").alias("__key")).filter(F.col("__key").isNotNull())
    return not_expected.join(ex, concat_key("schema_name", "name") == F.col("__key"), "left_anti")
