"""Corpus jobs over the tables of a folder: (spark, base_dir) -> DataFrame.

Each applies one operator of this package to its whole table and derives the
reported columns from the operator's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import (
    bpe,
    fill_middle,
    isolation_rules,
    license_lookup,
    packing,
    quality_model,
    repeats,
    shingle_join,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from caremart.sources.tables import read_table, scratch_path


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2,048, neighbours in meaning together."""
    return packing.pack_documents(spark, read_table(spark, base_dir, "documents"), bpe.read_vocabulary())


def tokenizer_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, base_dir, "documents"), bpe.read_vocabulary())


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and report where each document lies and its checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(spark, read_table(spark, base_dir, "documents"), bpe.read_vocabulary(), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out(parts: int, part: int) -> Column:
    """Documents set aside to test what was learned, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _labels(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").select("doc_id", label)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and the verdict at 0.7.

    A quarter of the documents is held out of learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), _held_out(4, 2)
    model = quality_model.fit_quality(docs, _labels(spark, base_dir, "quality").filter(~held_out))
    return quality_model.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    forest = isolation_rules.fit_rules(docs, _labels(spark, base_dir, "quality"))
    return isolation_rules.apply_rules(docs, forest, ["doc_id"])


def shingle_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, directly or through others."""
    return shingle_join.near_duplicates(spark, read_table(spark, base_dir, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that the corpus holds again."""
    found = repeats.remove_repeats(spark, read_table(spark, base_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic, with its nearest labelled examples.

    A fifth of the documents is held out of learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), _held_out(5, 0)
    examples = toxicity.fit_examples(spark, docs, _labels(spark, base_dir, "toxic").filter(~held_out))
    return toxicity.score_toxicity(docs, examples, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(spark, read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licence texts and notices in each document, to keep or drop it by its terms."""
    return license_lookup.find_licenses(read_table(spark, base_dir, "documents"), license_lookup.known_licenses(spark))


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components, each scaled to variance 1, with how well that worked."""
    white, found = whitening.whiten(spark, read_table(spark, base_dir, "embeddings"))
    components = F.posexplode("whitened").alias("k", "whitened")
    shares = F.array(*(F.lit(float(v)) for v in found.values / found.trace))
    return white.select("vec_id", "deviation", components).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), F.expr("try_cast(deviation AS LONG)").alias("deviation"),
        "whitened", F.get(shares, "k").cast("double").alias("explained"), F.lit(whitening.identity_error(white, len(found.values))).alias("identity_error"),
    )


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents rearranged for filling in the middle, with digests of the output and of the text restored from it."""
    found = fill_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    restored = fill_middle.restore_texts(found.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("restored", 256).alias("restored_sha256"))
