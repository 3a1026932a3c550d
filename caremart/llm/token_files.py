"""Token files: the ids of a corpus, Huffman coded, in document order.

One code serves the whole corpus.  It is built from the counts of all ids,
limited to 16 bits, and canonical, so the code lengths alone describe it.  Each
document is a block that can be read without the others: its bits start at a
byte, and a checkpoint holds the bit offset of every 256th id.  Reading looks up
16 bits at a time in a table and decodes from all checkpoints at once.

A token file set is a folder of Parquet files, so any store that Spark reads
will do:

* ``code``: id, bits (length of its code word)
* ``blocks``: document id, shard, start (ids of the shard before the document),
  n_tokens, bits, checkpoints; shards are in document order, and so are the
  rows of a shard
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.bpe import BATCH_BYTES, ID_TYPE, binary_ids, binary_rows, encode_texts
from caremart.llm.text import slices
from caremart.sources.tables import materialize

MAX_BITS, CHECKPOINT_IDS = 16, 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code word lengths of least total size, none over ``limit`` (package-merge).

    Each level pairs the cheapest items of the level below into packages and
    merges them with the symbols.  A symbol's length is the number of levels on
    which it is among the items taken."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} symbols do not fit into {limit} bits")
    order = np.argsort(counts, kind="stable")
    symbols = counts[order].astype(np.int64)
    level, levels = symbols, [np.ones(len(symbols), bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([symbols, packages])
        sort = np.argsort(both, kind="stable")
        level = both[sort]
        levels.append(sort < len(symbols))
    lengths, take = np.zeros(len(symbols), np.int64), 2 * len(symbols) - 2
    for is_symbol in reversed(levels):
        own = int(is_symbol[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Code:
    """Canonical code: words in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order].astype(np.int64)
        spans = 1 << (MAX_BITS - lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max()) + 1 if len(ids) else 0
        self.words, self.lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.words[ids], self.lengths[ids] = first >> (MAX_BITS - lengths), lengths
        self.table = np.zeros(1 << MAX_BITS, np.int32)
        used = int(spans.sum())
        self.table[:used] = np.repeat(ids.astype(np.int32) << 5 | lengths.astype(np.int32), spans)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all documents and their bounds; checkpoints and their bounds."""
        sizes = self.lengths[ids]
        bits = np.concatenate([[0], np.cumsum(sizes)])
        own_bits = bits[bounds[1:]] - bits[bounds[:-1]]
        ends = np.concatenate([[0], np.cumsum((own_bits + 7) // 8)])
        shift = np.repeat(ends[:-1] * 8 - bits[bounds[:-1]], np.diff(bounds))
        at = bits[:-1] + shift
        value = self.words[ids] << (24 - sizes - (at & 7))
        data = np.zeros(int(ends[-1]) + 3)
        for k in range(3):
            data += np.bincount((at >> 3) + k, weights=value >> (16 - 8 * k) & 255, minlength=len(data))[: len(data)]
        marks, mark_bounds = _marks(bounds)
        return data[:-3].astype(np.uint8), ends, (bits[marks] - np.repeat(bits[bounds[:-1]], np.diff(mark_bounds))).astype("<u4"), mark_bounds

    def decode(self, data: np.ndarray, ends: np.ndarray, checkpoints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Ids of all documents; every checkpoint is a lane, and each step reads one id in every lane."""
        marks, mark_bounds = _marks(bounds)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(mark_bounds))
        at = ends[doc] * 8 + checkpoints
        left = np.minimum(bounds[doc + 1] - marks, CHECKPOINT_IDS)
        order = np.argsort(-left, kind="stable")
        at, marks, left = at[order], marks[order], left[order]
        data = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
        out = np.empty(int(bounds[-1]), ID_TYPE)
        lanes = np.searchsorted(-left, -np.arange(CHECKPOINT_IDS), "left")
        for step in range(int(left[0]) if len(left) else 0):
            at = at[: lanes[step]]
            byte = at >> 3
            window = data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]
            found = self.table[window >> (8 - (at & 7)) & 0xFFFF]
            out[marks[: len(at)] + step] = found >> 5
            at = at + (found & 31)
        return out


def _marks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every 256th id of each document, and each document's part of them."""
    counts = -(-np.diff(bounds) // CHECKPOINT_IDS)
    mark_bounds = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(int(mark_bounds[-1])) - np.repeat(mark_bounds[:-1], counts)
    return np.repeat(bounds[:-1], counts) + within * CHECKPOINT_IDS, mark_bounds


def write_token_files(
    spark: SparkSession, docs: DataFrame, vocabulary: str, path: str, end_id: int = 2, id_column: str = "doc_id"
) -> None:
    """Encode every whole text, add the end id, and write a token file set to a new folder.

    Null and empty texts hold the end id alone.  Documents are in ascending
    order of the id column, nulls first; rows that share an id follow each other
    in the order of their tokens.  An empty table gives files without rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    tokens = materialize(spark, encode_texts(docs, vocabulary, end_id, id_column).drop("place").withColumnRenamed(id_column, "id"), "token-ids")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for b in slices(batches, "ids", BATCH_BYTES):
            total += np.bincount(binary_ids(b.column("ids"))[0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    # At most one row for each id of the vocabulary.
    counts = tokens.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    ids, lengths = counts["token"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    code_table = spark.createDataFrame([(int(a), int(b)) for a, b in zip(ids, lengths, strict=True)], "token int, bits int")
    code_table.coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for b in slices(batches, "ids", BATCH_BYTES):
            own, bounds = binary_ids(b.column("ids"))
            data, ends, checkpoints, mark_bounds = code.encode(own, bounds)
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("n_tokens"), binary_rows(data, ends), binary_rows(checkpoints, mark_bounds)],
                names=["id", "n_tokens", "bits", "checkpoints"],
            )

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for b in batches:
            ends = before + np.cumsum(b.column("n_tokens").to_numpy())
            start = ends - b.column("n_tokens").to_numpy()
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(np.full(len(ends), shard)), pa.array(start), *b.columns[1:]],
                names=["id", "shard", "start", "n_tokens", "bits", "checkpoints"],
            )

    coded = tokens.mapInArrow(encode, f"id {kind}, n_tokens long, bits binary, checkpoints binary")
    shards = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Bounds from the ids alone: a range partitioner would run the encoder once more to sample its rows.
    cuts = tokens.agg(F.percentile_approx("id", [k / shards for k in range(1, shards)] or [1.0], 100 * shards)).first()[0] or []
    cuts = sorted(set(cuts))
    coded = coded.withColumn("shard", F.lit(0) if not cuts else sum((F.col("id") > c).cast("int") for c in cuts))
    ordered = coded.repartitionById(len(cuts) + 1, F.coalesce("shard", F.lit(0))).drop("shard").sortWithinPartitions("id", "bits")
    blocks = ordered.mapInArrow(number, f"id {kind}, shard long, start long, n_tokens long, bits binary, checkpoints binary")
    blocks.withColumnRenamed("id", id_column).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(document id, start, n_tokens, ids) of a token file set.

    start counts the ids of all documents before it; ids is binary, little-endian
    unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    id_column = blocks.columns[0]
    kind = blocks.schema[id_column].dataType.simpleString()
    code_rows = spark.read.parquet(f"{path}/code").toPandas()
    ids, lengths = code_rows["token"].to_numpy(np.int64), code_rows["bits"].to_numpy(np.int64)
    # One row for each shard: the ids in all shards before it.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    shards = np.array([r["shard"] for r in totals], np.int64)
    before = np.cumsum([0, *(r["n"] for r in totals)])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for b in slices(batches, "bits", BATCH_BYTES // 2):
            (data, ends), (marks, _) = (_bytes(b.column(c)) for c in ("bits", "checkpoints"))
            bounds = np.concatenate([[0], np.cumsum(b.column("n_tokens").to_numpy())])
            own = code.decode(data, ends, marks.view("<u4"), bounds).astype("<u4")
            start = before[np.searchsorted(shards, b.column("shard").to_numpy())] + b.column("start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(start), b.column("n_tokens"), binary_rows(own, bounds)], names=["id", "start", "n_tokens", "ids"]
            )

    return blocks.mapInArrow(decode, f"`{id_column}` {kind}, start long, n_tokens long, ids binary")


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0])), offsets - offsets[0]
