"""Counts that describe the form of a text, for whole Arrow batches at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from caremart.llm.text import SpanHashes, utf8, window_hashes, word_bounds

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (
    "log_words", "mean_word", "symbol_share", "upper_share", "digit_share", "mark_share", "dup_line_share",
    "repeat_share", "distinct_share", "line_words", "stop_share",
)


@lru_cache(maxsize=1)
def _classes() -> dict[str, np.ndarray]:
    byte = np.arange(256)
    return {
        "char": (byte & 0xC0) != 0x80,
        "symbol": np.isin(byte, list(SYMBOLS)),
        "upper": (byte >= 65) & (byte <= 90),
        "digit": (byte >= 48) & (byte <= 57),
        "mark": np.isin(byte, list(b"!?;:\"'()[]{}/\\_=+~^`@-")),
        "stop": np.isin(byte, list(b".,")),
    }


def _within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each part."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur twice or more in its group, and did it occur before?"""
    order = np.lexsort((values, group))
    v, g = values[order], group[order]
    same = np.concatenate([[False], (v[1:] == v[:-1]) & (g[1:] == g[:-1])])
    again, before = np.empty(len(v), bool), np.empty(len(v), bool)
    before[order] = same
    again[order] = same | np.concatenate([same[1:], [False]])[: len(same)]
    return again, before


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text.

    n_words, words between space and \\t to \\r; word_chars, code points in them;
    n_symbols, characters of ``#*$%&|<>``; n_dup_lines, lines with a word equal to
    an earlier line; n_repeat_words, words in 5-word windows that the text holds
    twice or more.  Besides these: chars, upper, digit, mark, stop (characters of
    each kind), n_lines (lines with a word) and n_distinct (distinct words).
    A null or empty text has zeros."""
    data, bounds = utf8(texts)
    n = len(texts)
    kinds = _classes()
    start, end = word_bounds(data, bounds)
    doc = np.searchsorted(bounds, start, "right") - 1
    words = np.searchsorted(doc, np.arange(n + 1))
    hashes = SpanHashes(data)
    out = {"n_words": np.diff(words)}
    char_sums = np.concatenate([[0], np.cumsum(kinds["char"][data], dtype=np.int64)])
    out["chars"] = char_sums[bounds[1:]] - char_sums[bounds[:-1]]
    word_sums = np.concatenate([[0], np.cumsum(char_sums[end] - char_sums[start])])
    out["word_chars"] = word_sums[words[1:]] - word_sums[words[:-1]]
    for name, column in (("symbol", "n_symbols"), ("upper", "upper"), ("digit", "digit"), ("mark", "mark"), ("stop", "stop")):
        out[column] = _within(kinds[name][data], bounds)

    breaks = np.union1d(bounds, np.flatnonzero(data == 10) + 1)
    if len(breaks) > 1:
        line_start, line_end = breaks[:-1], breaks[1:].copy()
        line_end -= data[line_end - 1] == 10
        full = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
        line_start, line_end = line_start[full], line_end[full]
        line_doc = np.searchsorted(bounds, line_start, "right") - 1
        _, before = _repeats(hashes(line_start, line_end), line_doc)
        out["n_lines"], out["n_dup_lines"] = np.bincount(line_doc, minlength=n), np.bincount(line_doc[before], minlength=n)
    else:
        out["n_lines"] = out["n_dup_lines"] = np.zeros(n, np.int64)

    word = hashes(start, end)
    _, before = _repeats(word, doc)
    out["n_distinct"] = np.bincount(doc[~before], minlength=n)
    windows = window_hashes(word, WINDOW)
    inside = np.flatnonzero(doc[: len(windows)] == doc[WINDOW - 1 :][: len(windows)])
    again, _ = _repeats(windows[inside], doc[inside])
    step = np.zeros(len(word) + 1, np.int64)
    step[inside[again]] += 1
    ends = inside[again] + WINDOW
    step[: len(word) + 1] -= np.bincount(ends, minlength=len(word) + 1)
    out["n_repeat_words"] = np.bincount(doc[np.cumsum(step)[:-1] > 0], minlength=n)
    return out


def text_shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of size-free statistics for each text, in the order of SHARES; all finite."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["chars"], 1)
    lines = np.maximum(counts["n_lines"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            counts["upper"] / chars,
            counts["digit"] / chars,
            counts["mark"] / words,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            counts["n_distinct"] / words ** 0.8,
            np.log1p(counts["n_words"] / lines),
            counts["stop"] / words,
        ],
        1,
    )
