"""An idempotent upsert sink for ``foreachBatch``.

Each micro-batch writes its changed rows once, to a new folder
``<root>/batch_id=<n>/attempt=<id>``; nothing is ever overwritten or deleted.
A batch replayed after a restart writes another attempt with the same rows,
and reads take one completed attempt per batch (the one with a success
marker), so a batch counts exactly once.  The current table is the newest row
per key across the batches.  Every ``compact_every`` batches the current
table is written as a snapshot (``<root>/_snapshots/upto=<n>/attempt=<id>``);
reads take the newest completed snapshot plus the batches after it, so the
cost of a read does not grow with the stream's age.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.rows import best_per_key
from caremart.sources import fs

BATCH_COL = "batch_id"
SNAPSHOTS = "_snapshots"


def _attempt() -> str:
    return f"attempt={uuid.uuid4().hex[:12]}"


def _completed(spark: SparkSession, folder: str) -> str | None:
    """The first attempt under ``folder`` whose write finished."""
    for name in fs.list_dirs(spark, folder):
        if name.startswith("attempt=") and fs.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


class UpsertLog:
    def __init__(self, root: str, keys: Sequence[str], compact_every: int | None = 50):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store this batch's changed rows, and
        compact the log every ``compact_every`` batches."""
        df.write.parquet(f"{self.root}/{BATCH_COL}={batch_id}/{_attempt()}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = df.sparkSession
            snap = self._resolve(spark, schema=None, upto=batch_id)
            snap.write.parquet(f"{self.root}/{SNAPSHOTS}/upto={batch_id}/{_attempt()}")

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        base = f"{self.root}/{SNAPSHOTS}"
        found = []
        for name in fs.list_dirs(spark, base):
            if not name.startswith("upto="):
                continue
            n = int(name.split("=", 1)[1])
            path = _completed(spark, f"{base}/{name}")
            if path and (upto is None or n < upto):
                found.append((n, path))
        return max(found) if found else None

    def _batch_paths(self, spark: SparkSession, after: int | None, upto: int | None) -> list[str]:
        paths = []
        for name in fs.list_dirs(spark, self.root):
            if not name.startswith(f"{BATCH_COL}="):
                continue
            n = int(name.split("=", 1)[1])
            if (after is not None and n <= after) or (upto is not None and n > upto):
                continue
            path = _completed(spark, f"{self.root}/{name}")
            if path:
                paths.append(path)
        return paths

    def _resolve(self, spark: SparkSession, schema: str | None, upto: int | None = None) -> DataFrame:
        snap = self._latest_snapshot(spark, upto)
        paths = self._batch_paths(spark, snap[0] if snap else None, upto)
        parts = []
        if paths:
            reader = spark.read.option("basePath", self.root)
            if schema is not None:
                reader = reader.schema(f"{schema}, {BATCH_COL} bigint, attempt string")
            parts.append(reader.parquet(*paths).drop("attempt"))
        if snap:
            parts.append(spark.read.parquet(snap[1]).withColumn(BATCH_COL, F.lit(snap[0]).cast("bigint")))
        if not parts:
            if schema is None:
                raise ValueError(f"no completed batches under {self.root}")
            return spark.createDataFrame([], schema)
        log = parts[0]
        for p in parts[1:]:
            log = log.unionByName(p)
        return best_per_key(log, self.keys, [F.col(BATCH_COL).desc()]).drop(BATCH_COL)

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest row per key: the latest snapshot plus later batches."""
        return self._resolve(spark, schema)
