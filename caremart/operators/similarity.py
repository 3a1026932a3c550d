"""Pairs of similar short texts, found without comparing each text with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letter_groups(text: Column) -> Column:
    """Distinct groups of three neighbouring characters, with two blanks before and after the text."""
    padded = F.concat(F.lit("  "), text, F.lit("  "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def jaccard(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(0.0))


def _rarest(texts: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Each text with the rare letter groups of which a similar text must hold one.

    Two sets of similarity ``least`` share at least that part of the groups of
    either, so they cannot differ in all of a set's rarest ones."""
    groups = texts.select("text", F.explode(letter_groups(F.col("text"))).alias("group")).join(counts, "group", "left")
    ordered = groups.groupBy("text").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)), "group"))).alias("o"))
    size = F.size("o")
    needed = F.ceil(size * least - 1e-9).cast("int")
    return ordered.select("text", size.alias("size"), F.explode(F.slice("o", F.lit(1), size - needed + 1)["group"]).alias("group"))


def similar_texts(left: DataFrame, right: DataFrame, column: str, other: str, least: float) -> DataFrame:
    """Every pair (``column`` of ``left``, ``other`` of ``right``) whose letter groups have a Jaccard similarity of ``least``
    (over 0, up to 1) or more.

    Each pair comes once, however often its texts are repeated; NULL is similar to
    nothing.  Texts meet on their rarest letter groups only, so a name part that
    many share does not bring all of them together."""
    a = left.select(F.col(column).alias("text")).distinct()
    b = right.select(F.col(other).alias("text")).distinct()
    counts = b.select(F.explode(letter_groups(F.col("text"))).alias("group")).groupBy("group").agg(F.count("*").alias("n"))
    a = _rarest(a, counts, least).select("group", F.col("text").alias(column), F.col("size").alias("size_a"))
    b = _rarest(b, counts, least).select("group", F.col("text").alias(other), F.col("size").alias("size_b"))
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least - 1e-9
    met = a.join(b, "group").filter(alike).select(column, other).distinct()
    return met.filter(jaccard(letter_groups(F.col(column)), letter_groups(F.col(other))) >= least - 1e-9)
