"""Fill-in-the-middle training texts: part of the corpus is rearranged so that a model learns to write what lies between.

A text is cut in three.  Sentinels go in before each part, and the parts change
places inside the same buffer: neighbouring blocks swap when each is reversed and
then both together.  Reading the sentinels back tells where the blocks lie, so
the same swaps undone and the sentinels taken out give the text again, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.llm.text import slices, utf8, word_bounds

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Plan:
    """Which texts are rearranged and how: the seed of all choices, the percentage of texts rearranged, that of
    those which begin with the suffix, and the sentinels before prefix, suffix and middle."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def marks(self) -> tuple[bytes, bytes, bytes]:
        """The sentinels as bytes.  None may end as another or itself begins, or text beside one could look like one."""
        prefix, suffix, middle = (s.encode() for s in self.sentinels)
        found = (prefix, suffix, middle)
        if len(set(found)) < 3 or any(a.endswith(b[:k]) for a in found for b in found for k in range(1, len(b) + (a != b))):
            raise ValueError(f"sentinels must not overlap: {self.sentinels}")
        return found


def swap_blocks(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange buffer[start:middle] and buffer[middle:end] in place by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text, cut at two bytes, with its sentinels and in the order of the form."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[0:0] = prefix
    first, second = first + len(prefix), second + len(prefix) + len(middle)
    swap_blocks(buffer, 0 if form == SUFFIX_FIRST else first, second, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    prefix, suffix, middle = marks
    buffer = bytearray(output)
    # The block that was moved to the front goes back to the end.
    start = 0 if form == SUFFIX_FIRST else buffer.index(suffix)
    swap_blocks(buffer, start, buffer.index(prefix if form == SUFFIX_FIRST else middle), len(buffer))
    for mark in (suffix, middle, prefix):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _unit_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the units of all texts, and for each text where its own begin.

    A unit is a word with the white space before it; white space at the end of a text is one more."""
    start, end = word_bounds(data, bounds)
    last = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(last, np.searchsorted(bounds, start, "right") - 1, end)
    trailing = bounds[1:][(last < bounds[1:]) & (bounds[1:] > bounds[:-1])]
    ends = np.sort(np.concatenate([end, trailing]))
    return ends, np.searchsorted(ends, bounds, "right")


def _map_rows(rows: DataFrame, inputs: tuple[str, str], new_columns: str, compute: Callable[[pa.Array, pa.Array], list[pa.Array]]) -> DataFrame:
    """All columns of every row but the second input, and new columns computed from the two inputs as text."""
    added = StructType.fromDDL(new_columns)
    names = [c for c in rows.columns if c not in (inputs[1], *added.names)]
    schema = StructType([*(rows.schema[c] for c in names), *added])
    given = [F.col(f"`{c}`").cast("string").alias(a) for c, a in zip(inputs, ("a", "text"), strict=True)]
    sent = rows.select(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)), *given)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *compute(*part.columns[-2:])], names=schema.names)

    return sent.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, plan: Plan = Plan(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of every row but its text, and ``output``, ``form``, ``n``, ``prefix_chars`` and ``middle_chars``.

    Cuts fall between units: words with the white space before them, n of them in
    a text.  Where they fall, and the form, follows from the seed and the id
    alone, so repeated rows and reruns agree; a null id counts as empty.  Form
    plain leaves the text as it is, and the two lengths null: so do empty and null
    texts (output: empty) and texts that hold a sentinel.  Input columns with the
    names of new ones are replaced.
    """
    marks = plan.marks()

    def compute(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        data, bounds = utf8(texts)
        ends, units = _unit_ends(data, bounds)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
        whole, rows = data.tobytes(), []
        for k, key in enumerate(ids.to_pylist()):
            start, end, n = int(bounds[k]), int(bounds[k + 1]), int(units[k + 1] - units[k])
            text = whole[start:end]
            digest = hashlib.sha256(f"{plan.seed}:{key or ''}".encode()).hexdigest()
            one, two, moved, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            if not text or moved % 100 >= plan.percent or any(m in text for m in marks):
                rows.append((text, PLAIN, n, None, None))
                continue
            form = SUFFIX_FIRST if order % 100 < plan.suffix_first_percent else PREFIX_FIRST
            first, second = (int(ends[units[k] + c - 1]) if c else start for c in sorted((one % (n + 1), two % (n + 1))))
            output = rearrange(text, first - start, second - start, form, marks)
            rows.append((output, form, n, int(chars[first] - chars[start]), int(chars[second] - chars[first])))
        output, *others = zip(*rows, strict=True)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        return [pa.array(output, pa.binary()).view(pa.string()), *(pa.array(c, t) for c, t in zip(others, kinds, strict=True))]

    new = "output string, form string, n long, prefix_chars long, middle_chars long"
    return _map_rows(docs, (id_column, text_column), new, compute)


def restore_texts(rearranged: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """All columns of rearranged rows but ``output``, and ``restored``, the text made again from output and form.

    A null output gives an empty text, a null form counts as plain; an input column named restored is replaced."""
    marks = plan.marks()

    def compute(forms: pa.Array, outputs: pa.Array) -> list[pa.Array]:
        pairs = zip(outputs.view(pa.binary()).to_pylist(), forms.to_pylist(), strict=True)
        return [pa.array([restore(output or b"", form or PLAIN, marks) for output, form in pairs], pa.binary()).view(pa.string())]

    return _map_rows(rearranged, ("form", "output"), "restored string", compute)
