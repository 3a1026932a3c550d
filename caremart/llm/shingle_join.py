"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

1. Texts with equal shingle sets form a class, and one of each class goes on.
2. Whatever the order of shingles, two sets can only be similar enough if they
   share one of their first ones, so only documents that do meet in a tile.  The
   order puts common shingles last, so that few documents share a first one.  A
   tile that many documents would enter still is cut into blocks, and each pair of
   blocks is a tile.
3. In a tile, a document is compared with those in its size band.  Hashed
   bitmaps go first: the bits in which they differ bound the overlap from
   above.  What passes makes candidate groups.
4. Groups are joined again in tiles, now with the sorted shingle hashes, which
   give the exact overlap.

A tile links each document to the first one of its component and does not return
all pairs, since those links suffice to tell the components; a document already
connected is not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.text import SpanHashes, map_texts, ragged, slices, tidy, utf8, window_hashes, word_bounds
from caremart.operators.graph import linked_components
from caremart.sources.tables import materialize

TILE_DOCUMENTS, TILE_SHINGLES = 4_000, 2_000_000
#: Shingles are counted by so many leading bits of their hashes.
COUNT_BITS = 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` words, A-Z in lower case.
    A shorter text is one shingle; a text without words has none."""
    data, bounds = utf8(texts)
    start, end = word_bounds(data, bounds)
    words = SpanHashes(data, fold_case=True)(start, end)
    first = np.searchsorted(start, bounds)
    runs = window_hashes(words, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        out.append(np.unique(runs[a : b - width + 1]) if b - a >= width else window_hashes(words[a:b], max(1, b - a)))
    return out


def common_shingles(source: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted leading bits of shingles that stand out in the corpus, and how often they occur, as a power of two.

    Each task reports those that it meets far more often than chance would have it.
    There are at most 2^22 of them, however large the corpus is."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part in slices(batches):
            data, bounds = utf8(part.column("text"))
            words = SpanHashes(data, fold_case=True)(*word_bounds(data, bounds))
            np.add.at(counts, _leading(window_hashes(words, width)), 1)
        often = np.flatnonzero(counts > 16 + 8 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], names=["bits", "n"])

    found = source.select("text").mapInArrow(tidy(count), "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).orderBy("bits").toPandas()
    return found["bits"].to_numpy(np.int64), np.log2(found["n"].to_numpy(np.float64)).astype(np.int64)


def _leading(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def first_shingles(hashes: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """So many of a set's shingles, the rarest first, that any set similar to it shares one of them."""
    needed = len(hashes) - -(-percent * len(hashes) // 100) + 1 if len(hashes) else 0
    bits, often = common
    if not len(bits) or not needed:
        return hashes[:needed]
    leading = _leading(hashes)
    at = np.minimum(np.searchsorted(bits, leading), len(bits) - 1)
    return hashes[np.argsort(np.where(bits[at] == leading, often[at], 0), kind="stable")[:needed]]


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Parities of the hashes that fall on each bit, in 64-bit words.

    There are at least as many bits as hashes: with half as many, sets that have nothing in common pass too often."""
    bits = 1 << max(6, len(hashes).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _fold(maps: np.ndarray, words: int) -> np.ndarray:
    """The bitmaps that fewer bits would have given."""
    while maps.shape[-1] > words:
        half = maps.shape[-1] // 2
        maps = maps[..., :half] ^ maps[..., half:]
    return maps


def tile_links(sizes: np.ndarray, maps: list[np.ndarray], percent: int, exact: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links from the first document of each component of a tile to its others.

    Components are followed from one document to the next.  ``exact`` tells which of
    the documents that pass the bitmaps are similar to a given one.

    100 * overlap >= percent * union means that at most (100 - percent) / (100 +
    percent) of both sizes together differ, and no more bits than that can."""
    widths = np.array([len(m) for m in maps])
    stacks = {w: np.stack([m for m in maps if len(m) == w]) for w in np.unique(widths).tolist()}
    place = np.zeros(len(maps), np.int64)
    for w in stacks:
        place[widths == w] = np.arange((widths == w).sum())
    left, links = np.argsort(sizes, kind="stable"), []
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        members = todo.copy()
        while todo and len(left):
            i = todo.pop()
            low, high = np.searchsorted(sizes[left], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1])
            band, passed = left[low:high], np.zeros(high - low, bool)
            for w, stack in stacks.items():
                own = np.flatnonzero(widths[band] == w)
                if len(own):
                    common = min(w, len(maps[i]))
                    apart = np.bitwise_count(_fold(stack[place[band[own]]], common) ^ _fold(maps[i], common)).sum(1)
                    passed[own] = (100 + percent) * apart.astype(np.int64) <= (100 - percent) * (sizes[band[own]] + sizes[i])
            near = band[passed]
            if exact is not None and len(near):
                near = near[exact(i, near)]
            if len(near):
                todo += near.tolist()
                members += near.tolist()
                left = left[~np.isin(left, near)]
        first = min(members)
        links += [(first, j) for j in members if j != first]
    return links


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that tells which of some sets are similar to a given one, from the sorted hashes."""
    sizes = np.array([len(x) for x in sets], np.int64)
    data, begin = np.concatenate(sets), np.cumsum(sizes) - sizes

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        values = data[ragged(begin[others], sizes[others])]
        at = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
        ends = np.cumsum(sizes[others])
        sums = np.concatenate([[0], np.cumsum(sets[i][at] == values)])
        both = sums[ends] - sums[ends - sizes[others]]
        return 100 * both >= percent * (sizes[i] + sizes[others] - both)

    return similar


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of whole tiles from rows sorted by the column tile."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        tile = b.column("tile").to_numpy(zero_copy_only=False)
        if not len(tile):
            continue
        if held and held[-1].column("tile")[-1].as_py() != tile[0]:
            yield pa.concat_batches(held)
            held = []
        cut = int(np.searchsorted(tile, tile[-1], "left"))
        if cut:
            yield pa.concat_batches([*held, b.slice(0, cut)])
            held = []
        held.append(b.slice(cut))
    if held:
        yield pa.concat_batches(held)


def _join_tiles(rows: DataFrame, percent: int, payload: str) -> DataFrame:
    """(a, b) links within the tiles of rows (tile, id, n, payload).  The payload is a bitmap or the hashes."""
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _runs(batches):
            tile, ids = b.column("tile").to_numpy(), b.column("id")
            sizes = b.column("n").to_numpy().astype(np.int64)
            data = [np.frombuffer(x, np.uint64) for x in b.column(payload).to_pylist()]
            cuts = np.concatenate([[0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]]).tolist()
            links: list[tuple[int, int]] = []
            for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                own = data[s:e]
                if e - s < 2:
                    continue
                if payload == "bits":
                    found = tile_links(sizes[s:e], own, percent)
                else:
                    found = tile_links(sizes[s:e], [bitmap(x) for x in own], percent, similar_sets(own, percent))
                links += [(s + i, s + j) for i, j in found]
            at = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at[:, 0])), ids.take(pa.array(at[:, 1]))], names=["a", "b"])

    return rows.repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(tidy(run), f"a {kind}, b {kind}")


def _blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal the rows of a group to the tiles of its pairs of blocks; ``blocks`` is how many it is cut into."""
    own = F.pmod(F.xxhash64("id"), F.col(blocks))
    other = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    return other.withColumn("tile", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id column, n_shingles, component_id) of every row.

    Documents link when 100 * overlap >= percent * union for their sets of
    ``width``-word shingles.  component_id is the smallest id that links reach,
    the document's own without any.  Null texts and texts without words have no
    shingles and no links.  Rows with the same id count as one document; a null
    id links nothing and is its own (null) component.
    """

    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    common = common_shingles(source, width)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def describe(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, width)
            keys = [first_shingles(u, percent, common).view(np.int64) for u in sets]
            return [
                pa.array([len(u) for u in sets], pa.int64()),
                pa.array([int(u.sum().view(np.int64)) for u in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(u).view(np.int64)) for u in sets], pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array([bitmap(u).tobytes() for u in sets], pa.binary()),
            ]

        return describe

    described = map_texts(source, make, "n long, total long, parity long, keys array<long>, bits binary", ["id"])
    sets = materialize(spark, described, "shingle-sets")
    same = ["n", "total", "parity"]
    classes = sets.filter("n > 0").groupBy(*same).agg(F.min("id").alias("first")).dropna()
    firsts = sets.join(classes, same).filter("id = first").dropDuplicates(["id", *same]).select("id", "n", "keys", "bits")
    firsts = materialize(spark, firsts, "shingle-classes")

    rows = firsts.select("id", F.explode("keys").alias("key"))
    # Keys with the same members would make the same tile, so one of them is enough.
    members = [F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("s"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x")]
    shared = rows.groupBy("key").agg(F.count("*").alias("m"), *members).filter("m > 1").groupBy("m", "s", "x").agg(F.min("key").alias("key"))
    shared = shared.select("key", F.ceil(F.col("m") / TILE_DOCUMENTS).cast("long").alias("blocks"))
    tiles = _blocks(rows.join(shared, "key"), "key", "blocks").select("tile", "id")
    candidates = _join_tiles(tiles.join(firsts.select("id", "n", "bits"), "id"), percent, "bits")
    groups = linked_components(spark, candidates)

    loads = groups.join(firsts.select("id", "n"), "id").groupBy("component").agg(F.sum("n").alias("load"))
    groups = groups.join(loads, "component").select("id", "component", F.ceil(F.col("load") / TILE_SHINGLES).cast("long").alias("blocks"))

    def hashes() -> Callable[[pa.Array], list[pa.Array]]:
        def describe(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, width)
            return [pa.array([len(u) for u in sets], pa.int64()), pa.array([u.tobytes() for u in sets], pa.binary())]

        return describe

    exact = map_texts(source.join(groups, "id"), hashes, "n long, hashes binary", ["id", "component", "blocks"])
    links = _join_tiles(_blocks(exact, "component", "blocks").select("tile", "id", "n", "hashes"), percent, "hashes")
    components = linked_components(spark, links).withColumnRenamed("id", "first")
    classes = classes.join(components, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    found = sets.select("id", *same).join(classes, same, "left")
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
