"""Labelled documents for fitting models: statistics of all, or bounded samples for fitting on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.text import map_texts, slices


def _known(labels: DataFrame) -> DataFrame:
    return labels.toDF("id", "label").dropna().groupBy("id").agg(F.max("label").alias("label"))


def labelled_statistics(
    docs: DataFrame,
    labels: DataFrame,
    statistics: Callable[[pa.Array], np.ndarray],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, label, row of statistics) of all labelled documents.

    ``labels`` is read as by ``labelled_documents``.  Copies of a document under
    one id count once.  Only ids and statistics are shuffled, no texts."""
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(list(statistics(texts)), pa.list_(pa.float64()))]

    rows = map_texts(texts, make, "row array<double>", ["id"])
    return rows.join(_known(labels), "id").select("id", F.col("label").cast("long").alias("label"), "row").distinct()


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, label, text) of at most max_rows labelled documents, those with the smallest hashed ids.

    ``labels`` holds (id column, label).  Rows without id or label do not count,
    and where an id has several labels the largest does.  A repeated document
    id gives one row."""
    chosen = _known(labels).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    # max_rows pairs of numbers at most, so this side may always be broadcast.
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    statistics: Callable[[pa.Array], np.ndarray],
    id_column: str = "doc_id",
) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of a sample of labelled documents, in the order of their ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            rows = pa.array(list(statistics(b.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("label").cast(pa.int64()), rows], names=["id", "label", "row"])

    chosen = labelled_documents(docs, labels, max_rows, id_column)
    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(run, f"id {kind}, label long, row array<double>").dropDuplicates(["id"]).toPandas().sort_values("id")
    if not len(found):
        return np.zeros((0, 0)), np.zeros(0)
    return np.stack(found["row"].to_list()), found["label"].to_numpy(np.float64)
