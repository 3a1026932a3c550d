"""Whole-column text work on Arrow batches: slicing, word bounds and word hashes.

Texts reach Python as Arrow batches.  The functions here look at the UTF-8
bytes of all texts of a slice at once with numpy, so the cost per byte is a few
vector operations.  A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most max_bytes together;
    a longer single text makes a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the bounds of each text in it."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes where ``inside`` holds, by default all but
    space and \\t to \\r; runs end with their text."""
    inside = (data != 32) & ((data < 9) | (data > 13)) if inside is None else inside
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums of them make good hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up, down = np.full(n, _STEP), np.full(n, _BACK)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=2)
def _letters(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        # Workers live on, so what a longer text needs is not kept.
        self.up, self.down = _powers(SLICE_BYTES + 1) if len(data) <= SLICE_BYTES else _powers.__wrapped__(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters(fold_case)[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(raw + (end - start).astype(np.uint64) * _STEP)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out + words[k : k + n]) * _STEP
        out ^= out >> np.uint64(29)
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


_KEPT: list[Callable[[], None]] = []


def kept_by_worker(forget: Callable[[], None]) -> None:
    """Register what a worker keeps for later tasks of the same kind, by the function that lets go of it."""
    _KEPT.append(forget)


def free_memory(forget: bool = True) -> None:
    """Give memory that is no longer used back to the system; with ``forget`` also what was kept for other tasks.

    Workers outlive tasks, and allocators hold on to freed memory, so that every
    worker would in time take as much as its largest task did."""
    for let_go in _KEPT if forget else []:
        let_go()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], forget: bool = True) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function of a task, followed by ``free_memory``."""

    def tidied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if forget:
            free_memory()
        yield from run(batches)
        free_memory(forget)

    return tidied


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    new_columns: str,
    keep: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """The columns ``keep`` of every row (all by default) and new columns computed from its text.

    ``make`` runs once in each task and returns the function that turns a
    slice's texts into the new columns.  Kept columns that have the name of a new
    one are left out."""
    added = StructType.fromDDL(new_columns)
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = StructType([*(docs.schema[c] for c in names), *added])
    rows = docs.select(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)), F.col(f"`{text_column}`").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(part.column("text"))], names=schema.names)

    return rows.mapInArrow(tidy(run), schema)
