"""Pack documents into training sequences, neighbours in meaning side by side.

Every document becomes a vector of its hashed token counts, projected to a few
dimensions.  A Hilbert curve through that space gives each document one key;
documents near each other on the curve are near each other in the space.  A
range sort by that key deals the documents to partitions, and each partition
cuts its stream of ids into full sequences.  What is left at the end of a
partition becomes sequences whose lengths are powers of two, so no padding is
needed anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from caremart.llm.bpe import BATCH_BYTES, binary_ids, encode_texts
from caremart.llm.text import mix, slices
from caremart.sources.tables import materialize

DIMENSIONS, CURVE_BITS = 4, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below 2**bits.

    Each level rotates and reflects the cube it looks at, so that the curve
    leaves one sub-cube next to where it enters the following one."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            high = (x[k] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            if k:
                x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | row >> level & 1
    return out


def document_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Curve position of each document, from the mean of its tokens' hashed directions."""
    places = np.arange(int(ids.max()) + 1 if len(ids) else 1, dtype=np.uint64)
    sizes = np.maximum(np.diff(bounds), 1)
    cells = np.empty((len(bounds) - 1, DIMENSIONS), np.int64)
    for k in range(DIMENSIONS):
        signs = (mix(places * np.uint64(DIMENSIONS) + np.uint64(k + 1)) & np.uint64(1)).astype(np.int8) * 2 - 1
        sums = np.concatenate([[0], np.cumsum(signs.astype(np.int8)[ids], dtype=np.int64)])
        mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / sizes
        cells[:, k] = np.clip((mean + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_keys(cells, CURVE_BITS)


def sequence_cuts(total: int, before: int, length: int) -> list[int]:
    """Ends of the sequences that the last ``total - before`` ids of a stream fill."""
    ends, at = [], before
    while total - at >= length:
        ends.append(at := at + length)
    for bit in range(length.bit_length() - 1, -1, -1):
        if (total - at) & 1 << bit:
            ends.append(at := at + (1 << bit))
    return ends


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id"
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` ids (a power of two).

    Each document is its text's ids and the end id; a null or empty text is the
    end id alone.  Returns per piece the id column, start (ids of its document
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, and offset in the sequence.  Repeated
    rows and null ids are documents of their own.  An empty table gives no rows.
    """
    if length & length - 1:
        raise ValueError("length must be a power of two")
    kind = docs.schema[id_column].dataType.simpleString()
    tokens = encode_texts(docs, vocabulary, end_id, id_column, place=document_keys).withColumnRenamed(id_column, "id")
    placed = materialize(spark, tokens.select("id", "place", "ids"), "packing")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id", "ids")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, sequence, filled = TaskContext.get().partitionId() << 33, 0, 0
        # Enough ids for a full sequence stay back, so that the open sequence can always be filled at the end.
        held: list[pa.RecordBatch] = []
        after: list[pa.RecordBatch] = []
        size = 0
        for b in slices(batches, "ids", BATCH_BYTES):
            after.append(b)
            size += int(binary_ids(b.column("ids"))[1][-1])
            if size >= length:
                if held:
                    out, sequence, filled = _pieces(pa.concat_batches(held), partition, sequence, filled, length, False)
                    yield out
                held, after, size = after, [], 0
        if held or after:
            yield _pieces(pa.concat_batches([*held, *after]), partition, sequence, filled, length, True)[0]

    return ordered.mapInArrow(
        pack, f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


def _pieces(batch: pa.RecordBatch, partition: int, sequence: int, filled: int, length: int, last: bool):
    """Cut a batch's documents where sequences end.  ``filled`` ids of the open sequence came before it."""
    ids, bounds = binary_ids(batch.column("ids"))
    total = int(bounds[-1])
    if last:
        ends = np.array(sequence_cuts(filled + total, 0, length), np.int64) - filled
    else:
        ends = np.arange(length - filled, total + 1, length)
    begins = np.concatenate([[-filled], ends])
    cuts = np.union1d(bounds, ends)
    cuts = cuts[cuts <= total]
    start, end = cuts[:-1], cuts[1:]
    doc = np.searchsorted(bounds, start, "right") - 1
    own = np.searchsorted(begins, start, "right") - 1
    wide = ids.astype("<u4")
    crc = [zlib.crc32(wide[s:e]) for s, e in zip(start.tolist(), end.tolist(), strict=True)]
    columns = [start - bounds[doc], end - start, np.array(crc, np.int64), np.diff(bounds)[doc], partition + sequence + own, start - begins[own]]
    out = pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc)), *map(pa.array, columns)],
                                     names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return out, sequence + len(ends), total - int(begins[-1])
