"""Remove passages that a corpus holds more than once, found with suffix arrays.

A passage counts as repeated if a string of ``length`` bytes starts at two
places.  Suffixes are only sorted where that is possible:

1. Every window of ``length`` bytes picks one of its short strings, the one
   with the smallest hash.  Equal windows pick equal strings, so a window whose
   pick occurs once in the corpus has no copy.  Neighbouring windows mostly pick
   the same string; such a stretch of text is a segment.
2. Segments whose picks occur again meet in one task, each distinct segment once
   with the number of its copies.  There a suffix array puts equal windows side
   by side.  Two stages build it: suffixes smaller than their successors are
   sorted directly, and all others follow from scanning the buckets in order.
   Common prefixes of neighbours then show the repeated windows.
3. The repeated windows go back to the texts that hold the segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.llm.shingle_join import _blocks, _runs
from caremart.llm.text import SpanHashes, map_texts, ragged, slices, tidy, utf8
from caremart.sources.tables import materialize

PICK_BYTES = 32
ARRAY_BYTES = 2 << 20


def segments(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """For each segment: text number, first window, windows, copies in a row, hash of its pick, hash of its bytes.

    Equal segments that follow each other, as in periodic text, count as one with copies."""
    data, bounds = utf8(texts)
    pick, span = min(PICK_BYTES, length), length - min(PICK_BYTES, length) + 1
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = SpanHashes(data)
    at = np.arange(len(data) - pick + 1)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # The position in the low bits makes the first of equal picks the smallest.
    order = hashes(at, at + pick) & ~low | at.astype(np.uint64)
    rows = np.concatenate([order, np.full(-len(order) % span, ~np.uint64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    picked = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & low).astype(np.int64)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    starts = ragged(bounds[:-1], sizes)
    doc = np.repeat(np.arange(len(texts)), sizes)
    own = picked[starts]
    first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])])) if len(own) else np.zeros(0, np.int64)
    windows = np.diff(np.append(first, len(own)))
    begin = starts[first]
    doc, pick_hash = doc[first], hashes(own[first], own[first] + pick).view(np.int64)
    body_hash = hashes(begin, begin + windows + length - 1).view(np.int64)
    same = np.concatenate([[False], (body_hash[1:] == body_hash[:-1]) & (pick_hash[1:] == pick_hash[:-1]) & (doc[1:] == doc[:-1])])[: len(doc)]
    lead = np.flatnonzero(~same)
    copies = np.diff(np.append(lead, len(doc)))
    return doc[lead], (begin - bounds[doc])[lead], windows[lead], copies, pick_hash[lead], body_hash[lead]


def suffix_array(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions in ``wanted`` (flags) in the order of the suffixes that start there, to ``depth`` bytes at least."""
    n = len(data)
    turn = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    up = np.append(data[turn[:-1]] < data[turn[:-1] + 1], False)
    small = np.repeat(up, np.diff(turn, prepend=-1))
    # A larger suffix is placed through its successor, so successors are needed up to the next smaller one.
    step = np.where(small, np.arange(n), n)
    stop = np.minimum.accumulate(step[::-1])[::-1]
    at = np.flatnonzero(wanted)
    change = np.zeros(n + 2, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(stop[at], n - 1) + 1, -1)
    needed = np.cumsum(change[:n]) > 0

    raw, direct = data.tobytes(), np.flatnonzero(needed & small)
    keys = [raw[i : i + depth] for i in direct.tolist()]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    direct_ends = np.searchsorted(data[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and needed[-1]:
        placed[data[-1]].append(np.array([n - 1]))
    large, out = needed & ~small, []

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Place the larger suffixes one byte before the scanned ones; those of the same bucket are returned."""
        before = scanned[scanned > 0] - 1
        before = before[large[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        ends = np.flatnonzero(np.append(first[1:] != first[:-1], True)) + 1 if len(first) else []
        same, low = np.zeros(0, np.int64), 0
        for high in ends:
            if first[low] == byte:
                same = before[low:high]
            else:
                placed[first[low]].append(before[low:high])
            low = high
        return same

    for byte in range(256):
        wave = np.concatenate(placed[byte]) if placed[byte] else np.zeros(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        own = direct[direct_ends[byte] : direct_ends[byte + 1]]
        if len(own):
            out.append(own)
            induce(own, byte)
    order = np.concatenate(out) if out else np.zeros(0, np.int64)
    return order[wanted[order]]


def common_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of an array has ``length`` bytes in common with the one before it."""
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for offset in [*range(0, length - 7, 8), *range(length // 8 * 8, length)]:
        width = 8 if offset + 8 <= length else 1
        words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        left = left[words[order[left] + offset] == words[order[left - 1] + offset]]
    same[left] = True
    return same


def repeated_windows(bodies: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """For all windows of all segments one after the other: does the window start anywhere else?"""
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    data, begin = np.frombuffer(b"".join(bodies), np.uint8), np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    starts = ragged(begin, windows)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, wanted, length)
    same = common_prefix(data, order, length)
    found = np.zeros(len(data), bool)
    found[order] = same | np.append(same[1:], False)
    return found[starts] | np.repeat(copies > 1, windows)


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def segments_with_copies(found: DataFrame) -> DataFrame:
    """The segments whose picks occur more than once.

    Copies are added up before they are shuffled, and a join can split the rows of a
    common pick, which a window could not."""
    picks = found.groupBy("pick").agg(F.sum("copies").alias("n")).filter("n > 1").select("pick")
    return found.join(picks, "pick").select(found.columns)


def segment_bodies(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(pick, id, copies, blocks, bytes) of the wanted segments of texts (_k1, _k2, text).

    Rows with the same text bring its segments once, so what a tile holds follows
    its distinct segments."""
    texts = texts.dropDuplicates(["_k1", "_k2"]).join(wanted, ["_k1", "_k2"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            data, bounds = utf8(b.column("text"))
            rows = b.column("s").flatten()
            begin, windows, copies, pick, body, blocks = (rows.field(k) for k in range(6))
            counts = np.diff(b.column("s").offsets.to_numpy())
            low = begin.to_numpy() + np.repeat(bounds[:-1], counts)
            high = low + windows.to_numpy() + length - 1
            raw = data.tobytes()
            bodies = pa.array([raw[x:y] for x, y in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pick, body, copies, blocks, bodies], names=["pick", "id", "copies", "blocks", "bytes"])

    return texts.mapInArrow(tidy(cut), "pick long, id long, copies long, blocks long, bytes binary")


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200, keep: list[str] | None = None, text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """The columns ``keep`` of every row (all by default) and what is left of its text.

    Every byte covered by a string of ``length`` bytes that starts anywhere else,
    in any text or the same one, is removed.  New columns: kept (binary, the other
    bytes joined), n_bytes, n_removed, n_spans (runs of removed bytes).  Null texts
    count as empty; texts under ``length`` bytes are left as they are.  With
    ``whole_characters`` a character that loses a byte goes as a whole.  Copies of a
    row are repeats of each other.  Input columns with the names of new ones are
    replaced.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    # Texts are told apart by 128 bits of hash, so rows need no unique id.
    keys = [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def describe(texts: pa.Array) -> list[pa.Array]:
            doc, *columns = segments(texts, length)
            offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["begin", "windows", "copies", "pick", "body"])
            return [pa.ListArray.from_arrays(offsets, rows)]

        return describe

    item = "struct<begin:long,windows:long,copies:long,pick:long,body:long>"
    found = map_texts(docs.select(*keys, text.alias("text")), make, f"s array<{item}>", ["_k1", "_k2"])
    found = found.select("_k1", "_k2", F.inline("s"))
    again = materialize(spark, segments_with_copies(found), "repeat-segments")

    firsts = [F.first(c).alias(c) for c in ("_k1", "_k2", "begin", "windows")]
    distinct = again.groupBy("pick", "body").agg(F.sum("copies").alias("copies"), *firsts)
    loads = distinct.groupBy("pick").agg(F.ceil(F.sum(F.col("windows") + length) / ARRAY_BYTES).cast("long").alias("blocks"))
    wanted = distinct.join(loads, "pick").groupBy("_k1", "_k2").agg(F.collect_list(F.struct("begin", "windows", "copies", "pick", "body", "blocks")).alias("s"))
    bodies = segment_bodies(docs.select(*keys, text.alias("text")), wanted, length)
    tiles = _blocks(bodies, "pick", "blocks").select("tile", "pick", "id", "copies", "bytes")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _runs(batches):
            for b in _whole_tiles(whole):
                values = b.column("bytes").to_pylist()
                flags = repeated_windows(values, b.column("copies").to_numpy(), length)
                ends = np.cumsum([len(v) - length + 1 for v in values])
                spans = [_spans(flags[e - len(v) + length - 1 : e]) for v, e in zip(values, ends.tolist(), strict=True)]
                out = [pa.array([x[k] for x in spans], pa.list_(pa.int64())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([b.column("pick"), b.column("id"), *out], names=["pick", "body", "low", "high"])

    hits = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(tidy(search), "pick long, body long, low array<long>, high array<long>")
    spans = hits.select("pick", "body", F.inline(F.arrays_zip("low", "high")))
    runs = again.join(spans, ["pick", "body"]).select(
        "_k1", "_k2",
        (F.col("begin") + F.col("low")).alias("low"),
        (F.col("begin") + F.col("high") + (F.col("copies") - 1) * F.col("windows") + length - 1).alias("high"),
    )
    runs = runs.groupBy("_k1", "_k2").agg(F.collect_set(F.struct("low", "high")).alias("_runs"))

    added = StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    rows = docs.select(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)), *keys, text.alias("text"))
    rows = rows.join(runs, ["_k1", "_k2"], "left").select(*(f"c{k}" for k in range(len(names))), "text", F.coalesce("_runs", F.array()).alias("_runs"))
    schema = StructType([*(docs.schema[c] for c in names), *added])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            data, bounds = utf8(b.column("text"))
            runs = b.column("_runs").flatten()
            first = np.repeat(bounds[:-1], np.diff(b.column("_runs").offsets.to_numpy()))
            change = np.bincount(first + runs.field(0).to_numpy(), minlength=len(data) + 1) - np.bincount(
                first + runs.field(1).to_numpy(), minlength=len(data) + 1
            )
            gone = np.cumsum(change)[: len(data)] > 0
            if whole_characters and gone.any():
                character = np.cumsum((data & 0xC0) != 0x80)
                gone = np.bincount(character, gone)[character] > 0
            sums = np.concatenate([[0], np.cumsum(gone)])
            removed = sums[bounds[1:]] - sums[bounds[:-1]]
            opens = gone & np.concatenate([[True], ~gone[:-1]])[: len(gone)]
            inner = bounds[:-1][np.diff(bounds) > 0]
            opens[inner] = gone[inner]
            spans = np.concatenate([[0], np.cumsum(opens)])
            left = data[~gone].tobytes()
            ends = bounds - sums[bounds]
            kept = pa.array([left[s:e] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
            counts = [np.diff(bounds), removed, spans[bounds[1:]] - spans[bounds[:-1]]]
            yield pa.RecordBatch.from_arrays([*b.columns[: len(names)], kept, *map(pa.array, counts)], names=schema.names)

    return rows.mapInArrow(tidy(remove), schema)


def _whole_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ARRAY_BYTES of a batch of whole tiles, none of them cut."""
    tile = batch.column("tile").to_numpy()
    sizes = np.diff(np.frombuffer(batch.column("bytes").buffers()[1], np.int32)[batch.column("bytes").offset :][: len(tile) + 1])
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    cuts = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile))
    while start < len(tile):
        before = total[start - 1] if start else 0
        most = np.searchsorted(total, before + ARRAY_BYTES, "right")
        own = cuts[(cuts > start) & (cuts <= most)]
        end = int(own[-1] if len(own) else cuts[cuts > start][0])
        yield batch.slice(start, end - start)
        start = end
