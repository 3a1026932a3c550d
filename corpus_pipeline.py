"""Turn raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept.  All but the
last return the columns of documents; the last says where each document's
tokens lie in the training sequences.  ``run`` writes what a stage returns to a
new folder of the cluster's shared checkpoint area and reads it back for the
next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import bpe, isolation_rules, packing, quality_model, repeats, shingle_join
from caremart.sources.tables import materialize, read_table

LEAST_QUALITY = 0.7


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").select("doc_id", "quality")


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column) -> DataFrame:
    """The documents for which the judge's verdict holds, unchanged: no column of theirs can clash with one of its own."""
    apart = docs.toDF(*(c if c in ("doc_id", "text") else f"_{k}" for k, c in enumerate(docs.columns)))
    return judge(apart).filter(verdict).select(apart.columns).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are probably of good quality, by a model learned from the labelled ones among them."""
    model = quality_model.fit_quality(docs, _labels(spark, base_dir))
    return _kept(docs, lambda d: quality_model.score_quality(d, model), F.col("score") >= LEAST_QUALITY)


def keep_regular(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the plain rules and are no anomalies among good ones."""
    forest = isolation_rules.fit_rules(docs, _labels(spark, base_dir))
    return _kept(docs, lambda d: isolation_rules.apply_rules(d, forest), F.col("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; documents without id stay."""
    groups = shingle_join.near_duplicates(spark, docs)
    firsts = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id").select(docs.columns).union(docs.filter("doc_id IS NULL")).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents without the passages that others hold too; those with nothing left go.

    A character of which a passage holds only some bytes goes with it."""
    apart = docs.toDF(*(c if c == "text" else f"_{k}" for k, c in enumerate(docs.columns)))
    found = repeats.remove_repeats(spark, apart, whole_characters=True).filter("n_removed < n_bytes OR n_bytes = 0")
    cut = F.col("n_removed") > 0
    found = found.withColumn("text", F.when(cut, F.col("kept").cast("string")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        own = apart.columns[docs.columns.index("n_chars")]
        found = found.withColumn(own, F.when(cut, F.length("text")).otherwise(F.col(own)).cast(docs.schema["n_chars"].dataType))
    return found.select(apart.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2,048."""
    return packing.pack_documents(spark, docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_regular),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
