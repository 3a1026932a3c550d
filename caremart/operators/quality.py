"""Data checks.

Each check returns its violations as a DataFrame (an empty result is a pass),
and ``failure_count`` reduces it to one number inside the plan.  A report
unions one single-row aggregate per check, so the whole suite is one Spark job
and nothing but the final rows reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.columns import parse_text_timestamp, wall_clock


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur on more than one row, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Column tuples that occur on more than one row; NULL is a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their count."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    p = parent.select(F.col(field).alias("__pk")).filter(F.col("__pk").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(p, F.col(col) == F.col("__pk"), "left_anti")


@dataclass
class Check:
    """One declared check of a table.

    Either ``violations`` (a DataFrame whose row count is the failure count,
    as for grouped checks) or ``table`` with a row ``predicate`` (a failure
    per matching row).  Row checks on the same table share one aggregation.
    """

    model: str
    check: str
    column_name: str
    violations: DataFrame | None = None
    severity: str = "error"
    table: DataFrame | None = None
    predicate: Column | None = None


def not_null_check(model: str, table: DataFrame, col: str, severity: str = "error") -> Check:
    return Check(model, "not_null", col, severity=severity, table=table, predicate=F.col(col).isNull())


def grade(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def _labelled(c: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(c.model).alias("model"),
        F.lit(c.check).alias("check"),
        F.lit(c.column_name).alias("column_name"),
        failures.cast("bigint").alias("failures"),
        F.lit(c.severity).alias("severity"),
    )


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: its failure count and status ('pass' or its severity).

    Row checks on one table are counted together with ``count_if`` in a single
    aggregation; each grouped check is one more aggregation.  All of them are
    unioned into one plan."""
    parts: list[DataFrame] = []
    by_table: dict[int, list[Check]] = {}
    tables: dict[int, DataFrame] = {}
    for c in checks:
        if c.table is not None:
            by_table.setdefault(id(c.table), []).append(c)
            tables[id(c.table)] = c.table
        else:
            agg = c.violations.agg(F.count(F.lit(1)).alias("__f"))
            parts.append(agg.select(F.inline(F.array(_labelled(c, F.col("__f"))))))
    for key, group in by_table.items():
        counts = tables[key].agg(*[F.count_if(c.predicate).alias(f"__f{i}") for i, c in enumerate(group)])
        parts.append(counts.select(F.inline(F.array(*[_labelled(c, F.col(f"__f{i}")) for i, c in enumerate(group)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "model", "check", "column_name", "failures", grade(F.col("failures"), F.col("severity")).alias("status")
    )


def check_freshness(df: DataFrame, col: str, as_of, warn_hours: int = 48, error_hours: int = 72,
                    parse_text: bool = True) -> DataFrame:
    """Age of the newest update: 'pass' up to ``warn_hours``, 'warn' up to
    ``error_hours``, else 'error'.  No parseable time at all is an error."""
    ts = parse_text_timestamp(col) if parse_text else F.col(col).cast("timestamp_ntz")
    as_of_c = wall_clock(as_of)
    agg = df.agg(F.max(ts).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), as_of_c)
    return agg.select(
        "max_loaded_at",
        age.cast("bigint").alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age <= warn_hours * 3600, F.lit("pass"))
        .when(age <= error_hours * 3600, F.lit("warn"))
        .otherwise(F.lit("error"))
        .alias("status"),
    )


def check_contract_columns(df: DataFrame, contract: T.StructType, name: str = "table") -> None:
    """Fail when a declared column is missing or an undeclared one appears."""
    have = df.columns
    want = contract.fieldNames()
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in want]
    if missing or extra:
        raise ValueError(f"{name} does not match its contract: missing {missing}, unexpected {extra}")


def enforce_contract(df: DataFrame, contract: T.StructType, name: str = "table") -> DataFrame:
    """Check names and types against a declared contract and return the
    columns in contract order.  A type mismatch fails at once: it is a schema
    fact, known before any row is read."""
    check_contract_columns(df, contract, name)
    have = dict((f.name, f.dataType) for f in df.schema.fields)
    wrong = [f.name for f in contract.fields if have[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{name} has columns of the wrong type: {wrong}")
    return df.select(*contract.fieldNames())


def conform_contract(df: DataFrame, contract: T.StructType, name: str = "table",
                     converters: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Convert every column to its declared type and list, per row, the
    columns whose non-NULL input does not fit (its converted value is NULL).

    A column is converted with ``try_cast`` unless ``converters`` names a
    function for it.  Missing or undeclared columns fail at once."""
    check_contract_columns(df, contract, name)
    converters = converters or {}

    def convert(f: T.StructField) -> Column:
        fn = converters.get(f.name)
        return (fn(F.col(f.name)) if fn else F.col(f.name)).try_cast(f.dataType)

    casts = [convert(f).alias(f.name) for f in contract.fields]
    fails = [F.when(F.col(f.name).isNotNull() & convert(f).isNull(), F.lit(f.name)) for f in contract.fields]
    failed = F.filter(F.array(*fails), lambda x: x.isNotNull())
    return df.select(*casts, failed.alias("failed_columns"))
