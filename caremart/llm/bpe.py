"""Byte-level BPE over whole columns of text.

A text is cut into pieces (words with their leading space, numbers, runs of
symbols, white space); each piece is merged on its own, and equal pieces get
equal ids.  So each batch finds its distinct pieces first and merges only those
that its task has not met before; the ids of all texts are then gathered from
that table.

Pieces are merged on contiguous arrays: the ids between the boundaries that
are left and, beside them, the rank of each adjacent pair.  Every step takes
the smallest rank, deletes that boundary and looks up the two ranks next to
it.  Pieces of about equal length take their steps together, one row each.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from caremart.llm.text import kept_by_worker, ragged, slices, tidy, utf8

LETTER, NUMBER, SPACE, OTHER_SPACE, SYMBOL, EDGE = 1, 2, 3, 4, 5, 9
NO_RANK = 2**31 - 1
ID_TYPE = "<u2"
ROW_WIDTHS = (4, 8, 12, 16, 24, 48)
CACHED_PIECES = 400_000
BATCH_BYTES = 3 << 20


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job starts; tasks get it by value.

    Without a path it is byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _char_kinds() -> np.ndarray:
    """What each code point is to the split: letter, number, space, other white space or symbol."""
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (OTHER_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            kinds[points[m.start()] : points[m.end() - 1] + 1] = kind
    kinds[32] = SPACE
    return kinds


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters that start at the given bytes."""
    out = data[at].astype(np.int32)
    for least, more, mask in ((0xC0, 1, 0x1F), (0xE0, 2, 0x0F), (0xF0, 3, 0x07)):
        own = np.flatnonzero(data[at] >= least)
        value = out[own] * 0 + (data[at[own]] & mask)
        for k in range(1, more + 1):
            value = value << 6 | data[at[own] + k] & 0x3F
        out[own] = value
    return out


def piece_starts(data: np.ndarray, bounds: np.ndarray, special: bytes = b"") -> np.ndarray:
    """Byte positions where the pieces of all texts start.

    A run of letters, numbers or symbols takes one space before it along; the
    rest of the white space before it is a piece.  's 't 're 've 'm 'll 'd are
    pieces where an apostrophe starts one.  Occurrences of ``special`` are
    pieces, and the text ends before them and begins anew after them."""
    inside = np.zeros(0, np.int64)
    if special:
        raw, found, at = data.tobytes(), [], 0
        while (at := raw.find(special, at)) >= 0:
            if np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + len(special), "left"):
                found.append(at)
                at += len(special) - 1
            at += 1
        if found:
            marks = np.array(found, np.int64)
            bounds = np.union1d(bounds, np.concatenate([marks, marks + len(special)]))
            inside = ragged(marks + 1, np.full(len(marks), len(special) - 1))
    if data.size and data.max() < 128:
        at, char_bounds, kinds = None, bounds, _char_kinds()[:128][data]
    else:
        at = np.flatnonzero((data & 0xC0) != 0x80)
        char_bounds = np.searchsorted(at, bounds)
        kinds = _char_kinds()[:256][data[at]]
        wide = np.flatnonzero(data[at] >= 0xC0)
        kinds[wide] = _char_kinds()[_code_points(data, at[wide])]
    n = len(kinds)
    before, after = np.empty(n, np.uint8), np.empty(n, np.uint8)
    before[1:], after[:-1] = kinds[:-1], kinds[1:]
    first = np.unique(char_bounds[char_bounds < n])
    last = np.unique(char_bounds[char_bounds > 0]) - 1
    before[first], after[last] = EDGE, EDGE
    is_space = (kinds == SPACE) | (kinds == OTHER_SPACE)
    after_space = (before == SPACE) | (before == OTHER_SPACE)
    before_text = (after != SPACE) & (after != OTHER_SPACE) & (after != EDGE)
    start = np.where(is_space, ~after_space | before_text, (kinds != before) & (before != SPACE))
    chars = data if at is None else data[at]
    quotes = np.flatnonzero(start & (chars == 39) & (after == LETTER))
    if len(quotes):
        end_of = char_bounds[np.searchsorted(char_bounds, quotes, "right")]
        one = chars[quotes + 1]
        two = chars[np.minimum(quotes + 2, n - 1)]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        pair = one.astype(np.int32) << 8 | two
        long = (quotes + 3 <= end_of) & np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        ends = np.concatenate([quotes[short] + 2, quotes[long & ~short] + 3])
        start[quotes[short | long] + 1] = False
        start[ends[ends < n]] = True
    out = np.flatnonzero(start) if at is None else at[start]
    return np.setdiff1d(out, inside, assume_unique=True) if len(inside) else out


class Vocabulary:
    """Merges, ids and bytes of a byte-level BPE file, as arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # The file writes every byte as one printable character: these as themselves, the rest from 256 on.
        letter_of = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        byte_of = {c: b for b, c in letter_of.items()}
        self.byte_ids = np.array([ids[letter_of[b]] for b in range(256)], np.int32)
        added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.special = next(iter(added), "").encode()
        self.special_id = next(iter(added.values()), -1)
        self.size = max([*ids.values(), *added.values()]) + 1
        if self.size > 1 << 16:
            raise ValueError("ids are kept in 16 bits; the vocabulary has more")
        self.bytes_of: list[bytes] = [b""] * self.size
        for token, k in ids.items():
            self.bytes_of[k] = bytes(byte_of[c] for c in token)
        for token, k in added.items():
            self.bytes_of[k] = token.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.bits = max(4, (2 * len(merges)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        for rank, (a, b) in enumerate(merges):
            slot = int(self._slots(np.array([key := ids[a] * self.size + ids[b]]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; NO_RANK where the pair is not merged or an id is negative."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.ranks[slots], NO_RANK)
        todo = np.flatnonzero((held != keys) & (held >= 0))
        while len(todo):
            slots[todo] = (slots[todo] + 1) % len(self.keys)
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            out[todo[hit]] = self.ranks[slots[todo[hit]]]
            todo = todo[~hit & (held >= 0)]
        out[(left < 0) | (right < 0)] = NO_RANK
        return out

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge short pieces, one row each, filled up with -1."""
        done, rows = ids.copy(), np.arange(len(ids))
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        columns = np.arange(ids.shape[1])
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(ranks)), at]
            live = best < NO_RANK
            if not live.all():
                done[rows[~live]] = ids[~live]
                rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
            if not len(rows):
                return done
            every = np.arange(len(rows))
            ids[every, at] = self.merged[best]
            moved = columns + (columns > at[:, None])
            padded = np.concatenate([ids, np.full((len(ids), 1), -1, ids.dtype)], 1)
            ids = np.take_along_axis(padded, moved, 1)
            padded = np.concatenate([ranks, np.full((len(ids), 1), NO_RANK, ranks.dtype)], 1)
            ranks = np.take_along_axis(padded, moved[:, :-1], 1)
            right = np.minimum(at + 1, ids.shape[1] - 1)
            inner = at < ranks.shape[1]
            ranks[every[inner], at[inner]] = self.rank(ids[every, at], ids[every, right])[inner]
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(ids[left, at[left] - 1], ids[left, at[left]])

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece; each pass merges all places of the smallest rank,
        from the left, since no merge can make a pair of smaller rank."""
        while len(ids) > 1:
            ranks = self.rank(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_RANK:
                break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            first = at[np.searchsorted(run, run)]
            at = at[(at - first) % 2 == 0]
            ids = ids.copy()
            ids[at] = self.merged[best]
            ids = np.delete(ids, at + 1)
        return ids

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, starts = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.cumsum(sizes) - sizes
        counts = np.zeros(len(pieces), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in ROW_WIDTHS:
            own = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(own):
                rows = np.full((len(own), width), -1, np.int32)
                line = np.repeat(np.arange(len(own)), sizes[own])
                rows[line, ragged(np.zeros(len(own), np.int64), sizes[own])] = data[ragged(starts[own], sizes[own])]
                rows = self.merge_rows(rows)
                counts[own] = (rows >= 0).sum(1)
                parts.append((own, rows[rows >= 0]))
        for k in np.flatnonzero(sizes > ROW_WIDTHS[-1]):
            if pieces[k] != self.special:
                ids = self.merge_long(data[starts[k] : starts[k] + sizes[k]])
                counts[k] = len(ids)
                parts.append((np.array([k]), ids))
        ends = np.cumsum(counts)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
        for own, ids in parts:
            out[ragged(ends[own] - counts[own], counts[own])] = ids
        return out, counts


class TextEncoder:
    """Ids of whole texts.  Pieces of text are merged once and then known."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.vocabulary.special:
            self._learn([self.vocabulary.special], np.array([self.vocabulary.special_id], np.int32), np.array([1]))

    def _learn(self, pieces: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.counts), len(self.counts) + len(pieces)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the bounds of each text's ids."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starts = piece_starts(data, bounds, self.vocabulary.special)
        offsets = np.append(starts, len(data)).astype(np.int64)
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            self._learn(new, *self.vocabulary.merge(new))
        piece = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        counts = self.counts[piece]
        ids = self.ids[ragged(self.starts[piece], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def encoder(text: str) -> TextEncoder:
    """The encoder for a tokenizer file's text, kept by the worker for later tasks that encode."""
    return TextEncoder(Vocabulary(text))


kept_by_worker(encoder.cache_clear)


class TokenBytes:
    """Byte strings of ids, gathered for many ids at once."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of all ids one after the other, and where each text's part lies."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[ragged(self.starts[ids], sizes)], ends[bounds]


def encode_and_decode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns per row the id column, n_tokens, ids_sha256 (hex digest of the
    decimal ids joined by commas) and decoded_sha256 (hex digest of the decoded
    text as UTF-8).  Null and empty texts have no ids; both digests are then
    those of an empty string.  Repeated rows and null ids are kept as they are,
    and other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        decoded = TokenBytes(encode.vocabulary.bytes_of)
        decimal = TokenBytes([b"%d," % k for k in range(encode.vocabulary.size)])
        for part in slices(batches, "text", BATCH_BYTES):
            ids, bounds = encode(part.column("text"))
            listed, a = decimal.join(ids, bounds)
            texts, b = decoded.join(ids, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(bounds)),
                    pa.array([hashlib.sha256(listed[s : max(s, e - 1)]).hexdigest() for s, e in zip(a[:-1], a[1:], strict=True)], pa.string()),
                    pa.array([_text_digest(texts[s:e]) for s, e in zip(b[:-1], b[1:], strict=True)], pa.string()),
                ],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(tidy(run, forget=False), f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)


def _text_digest(data: np.ndarray) -> str:
    """Digest of decoded bytes; parts that are not UTF-8 count as replacement characters."""
    return hashlib.sha256(data.tobytes().decode("utf-8", "replace").encode()).hexdigest()


def encode_texts(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    place: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """(id column, n_tokens, ids, place): the ids of every whole text and one end id, as little-endian
    unsigned 16-bit integers, and what ``place`` makes of all ids and the texts' bounds in them (by default 0)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for part in slices(batches, "text", BATCH_BYTES):
            ids, bounds = encode(part.column("text"))
            own = np.full(len(ids) + part.num_rows, end_id, ID_TYPE)
            own[np.arange(len(ids)) + np.repeat(np.arange(part.num_rows), np.diff(bounds))] = ids
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(bounds)), binary_rows(own, bounds), pa.array(place(own, bounds) if place else np.zeros(part.num_rows, np.int64))],
                names=["id", "n_tokens", "ids", "place"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(tidy(run, forget=False), f"id {kind}, n_tokens long, ids binary, place long").withColumnRenamed("id", id_column)


def binary_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows that encode_texts made, and the bounds of each row's ids."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, ID_TYPE, int(offsets[-1] - offsets[0]) // 2, int(offsets[0])), (offsets - offsets[0]) // 2


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row, holding the row's part of an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
