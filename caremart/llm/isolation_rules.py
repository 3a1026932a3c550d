"""Quality rules: an isolation forest over the statistics that text rules use.

Trees split the good documents at random places until rows stand alone.  Each
tree has its own share of all labelled good documents.  A document unlike them is
alone after few splits, so a short mean path marks an anomaly.  Most trees split
by one statistic each, which shows values that no good document has; others pick
one at random for every split, which shows values that good documents do not have
together.  How short is too short is set from all labelled rows.
Two plain rules come first: texts of under ten words, and texts that repeat
themselves, are rejected whatever the forest says.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.labels import labelled_statistics
from caremart.llm.text import map_texts, tidy
from caremart.llm.text_stats import COUNTS, SHARES, text_counts, text_shares
from caremart.sources.tables import materialize

#: TREE_ROWS is the least share of a tree; with fewer rows than that for each tree, rows take part in several.
TREES, JOINT_TREES, TREE_ROWS, DEPTH = 24, 96, 256, 10
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
#: Path lengths are whole multiples of 1 / LENGTH_STEPS, so that rows can be counted by them.
LENGTH_STEPS = 256
#: Rows of statistics for one task: they are small, but each passes all trees.
TASK_ROWS = 8192
#: Weight of a good document that is rejected against a bad one that is kept.
COST_OF_LOSS = 20.0


@dataclass
class Tree:
    """A complete binary tree: each node's statistic and the value it splits at, or nan and the path length it stands for."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        node, own = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(DEPTH):
            at = self.value[node]
            node = np.where(np.isnan(at), node, 2 * node + 1 + (rows[own, self.column[node]] >= at))
        return self.length[node]


@dataclass
class Forest:
    """Groups of trees, one for each statistic and one for all together, and the path length below which each rejects a text."""

    groups: list[list[Tree]]
    threshold: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row, for each group."""
        means = [sum(tree.path_lengths(rows) for tree in trees) / len(trees) for trees in self.groups]
        return np.round(np.stack(means, 1) * LENGTH_STEPS) / LENGTH_STEPS if means else np.zeros((len(rows), 0))

    def accepts(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths >= self.threshold).all(1)


def _expected(n: np.ndarray) -> np.ndarray:
    """Mean path length of a random search tree of n rows: what a leaf of n rows stands for."""
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n == 2)


def _tree(rows: np.ndarray, columns: np.ndarray, margin: np.ndarray, random: np.random.Generator) -> Tree:
    """One tree of random splits by ``columns``, which are all that the rows hold.  Splits may fall up to
    ``margin`` beyond the rows, so values that no row has are parted from all of them early."""
    size = 2 ** (DEPTH + 1)
    tree = Tree(np.zeros(size, np.int8), np.full(size, np.nan), np.floor(np.log2(np.arange(1, size + 1))))
    node, own = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for _ in range(DEPTH):
        nodes, start, count = np.unique(node, return_index=True, return_counts=True)
        k = random.integers(len(columns), size=len(nodes))
        split, beyond = rows[own, np.repeat(k, count)], margin[columns[k]]
        tree.column[nodes] = columns[k]
        tree.value[nodes] = random.uniform(np.minimum.reduceat(split, start) - beyond, np.maximum.reduceat(split, start) + beyond)
        node = 2 * node + 1 + (split >= np.repeat(tree.value[nodes], count))
        order = np.argsort(node, kind="stable")
        node, own = node[order], own[order]
    nodes, count = np.unique(node, return_counts=True)
    tree.length[nodes] += _expected(count)
    return tree


def _groups(spread: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """The statistics and the number of trees of each group: one for each statistic that varies, and one for all of them."""
    varying = np.flatnonzero(spread > 0)
    return [(varying[[k]], TREES) for k in range(len(varying))] + ([(varying, JOINT_TREES)] if len(varying) > 1 else [])


def _turns(rows: int, trees: int) -> int:
    """In how many trees of a group each row takes part."""
    return min(trees, -(-TREE_ROWS * trees // rows))


def grow(rows: np.ndarray, spread: np.ndarray, seed: int = 7) -> Forest:
    """Random trees over rows in memory, each over its own share of them: some for each statistic, and some for all that vary.
    ``spread`` is how far each statistic ranges over all texts, good or not."""
    random = np.random.default_rng(seed)
    groups = []
    for columns, trees in _groups(spread):
        first, turns = random.permutation(len(rows)), _turns(len(rows), trees)
        groups.append([_tree(rows[(k - first) % trees < turns][:, columns], columns, spread / 4, random) for k in range(trees)])
    return Forest(groups, np.zeros(len(groups)))


def grow_apart(rows: DataFrame, count: int, spread: np.ndarray, seed: int = 7) -> Forest:
    """What ``grow`` does, for a table of ``count`` rows (id, row): every tree grows in a group of its own."""
    groups = _groups(spread)

    def shares(group: int) -> Column:
        columns, trees = groups[group]
        first, values = F.pmod(F.xxhash64("id", "row"), F.lit(trees)), F.array(*(F.col("row")[int(c)] for c in columns))
        return F.transform(
            F.sequence(F.lit(0), F.lit(_turns(count, trees) - 1)),
            lambda k: F.struct(F.lit(group).alias("group"), ((first + k) % trees).cast("int").alias("tree"), values.alias("row")),
        )

    def run(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        group, number = (k.as_py() for k in key)
        columns, _ = groups[group]
        values = pc.list_flatten(own.column("row")).to_numpy().reshape(-1, len(columns))
        tree = _tree(values, columns, spread / 4, np.random.default_rng([seed, group, number]))
        arrays = [pa.array([group], pa.int32()), pa.array([number], pa.int32()), pa.array([tree.column]), pa.array([tree.value]), pa.array([tree.length])]
        return pa.table(arrays, names=["group", "tree", "column", "value", "length"])

    if not groups:
        return Forest([], np.zeros(0))
    dealt = rows.select(F.inline(F.concat(*(shares(k) for k in range(len(groups))))))
    schema = "group int, tree int, column array<tinyint>, value array<double>, length array<double>"
    # The number is given, or Spark would put all trees of a small table in one task.
    grown = dealt.repartition(JOINT_TREES, "group", "tree").groupBy("group", "tree").applyInArrow(run, schema).toArrow()
    grown = grown.sort_by([("group", "ascending"), ("tree", "ascending")])
    forest: list[list[Tree]] = [[] for _ in groups]
    for k, group in enumerate(grown["group"].to_pylist()):
        forest[group].append(Tree(*(grown[c][k].values.to_numpy() for c in ("column", "value", "length"))))
    return Forest(forest, np.zeros(len(groups)))


def _thresholds(groups: int, worths: Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """Thresholds below which rejecting costs least, set for one group of trees after the other.

    ``worths`` gets the thresholds so far.  For each group it returns the path
    lengths of the rows they accept, ascending and each once, and what rejecting
    the rows of each length is worth."""
    thresholds = np.zeros(groups)
    for _ in range(groups):
        best = (0.0, 0, 0.0)
        for k, (lengths, worth) in enumerate(worths(thresholds)):
            total = np.cumsum(worth)
            at = int(total.argmax()) if len(total) else 0
            if len(total) > at + 1 and total[at] > best[0]:
                best = (total[at], k, (lengths[at] + lengths[at + 1]) / 2)
        if best[0] <= 0:
            break
        thresholds[best[1]] = max(thresholds[best[1]], best[2])
    return thresholds


def calibrate(lengths: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The thresholds for path lengths in memory, one column for each group of trees:
    a good row lost weighs COST_OF_LOSS bad rows kept."""
    worth = np.where(labels == 1, -COST_OF_LOSS, 1.0)

    def worths(thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = (lengths >= thresholds).all(1)
        for own in lengths[left].T:
            values, at = np.unique(own, return_inverse=True)
            yield values, np.bincount(at, worth[left], len(values))

    return _thresholds(lengths.shape[1], worths)


def calibrate_apart(lengths: DataFrame, groups: int) -> np.ndarray:
    """What ``calibrate`` does, for a table (label, lengths): only counts by path length leave it.

    However many thresholds are set, a row is counted at most twice: at first,
    and to take it back when a threshold rejects it."""
    worth = F.sum(F.when(F.col("label") == 1, -COST_OF_LOSS).otherwise(1.0))

    def count(rows: DataFrame, sign: int) -> pa.Table:
        each = rows.select("label", F.posexplode("lengths").alias("group", "length")).groupBy("group", "length")
        return each.agg((sign * F.count("*")).alias("rows"), (sign * worth).alias("worth")).toArrow()

    left, before, counts = lengths, np.zeros(groups), [count(lengths, 1)]

    def worths(thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nonlocal left
        for k in np.flatnonzero(thresholds > before):
            accepted = F.col("lengths")[int(k)] >= float(thresholds[k])
            counts.append(count(left.filter(~accepted), -1))
            left, before[k] = left.filter(accepted), thresholds[k]
        found = pa.concat_tables(counts).group_by(["group", "length"]).aggregate([("rows", "sum"), ("worth", "sum")])
        found = found.filter(pc.field("rows_sum") > 0).sort_by("length")
        group, length, total = (found[c].to_numpy() for c in ("group", "length", "worth_sum"))
        for k in range(groups):
            yield length[group == k], total[group == k]

    return _thresholds(groups, worths)


def fit_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> Forest:
    """Grow the forest on all good documents and set its thresholds on all labelled ones.

    ``labels`` holds (id column, 1 for good or 0).  Without good documents no
    text is rejected by the forest."""
    spark = docs.sparkSession
    known = labelled_statistics(docs, labels, lambda texts: text_shares(text_counts(texts)), id_column)
    known = materialize(spark, known, "rule-statistics")
    statistics = [F.col("row")[k] for k in range(len(SHARES))]
    count, good, *spread = known.agg(F.count("*"), F.count_if(F.col("label") == 1), *(F.max(c) - F.min(c) for c in statistics)).first()
    if not good:
        return Forest([], np.zeros(0))
    forest = grow_apart(known.filter("label = 1"), good, np.array(spread))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.column("row").flatten().to_numpy().reshape(-1, len(SHARES))
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(list(forest.path_lengths(rows)), pa.list_(pa.float64()))], names=["label", "lengths"])

    rows = known.select("label", "row").repartition(-(-count // TASK_ROWS))
    lengths = materialize(spark, rows.mapInArrow(tidy(run), "label long, lengths array<double>"), "path-lengths")
    threshold = calibrate_apart(lengths, len(forest.groups))
    # Trees that reject nothing need not be asked.
    return Forest([trees for trees, least in zip(forest.groups, threshold, strict=True) if least > 0], threshold[threshold > 0])


def apply_rules(docs: DataFrame, forest: Forest, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row (all by default), its rule statistics and the verdict.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over a fifth of the words in repeated
    five-word windows), path_length (the shortest of
    its mean paths, infinite if no trees reject anything), and kept.  Null and empty texts have no words and fail.  Repeated rows get equal verdicts; input columns with the same
    names are replaced.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def rules(texts: pa.Array) -> list[pa.Array]:
            counts = text_counts(texts)
            words, repeats = counts["n_words"], counts["n_repeat_words"]
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            lengths = forest.path_lengths(text_shares(counts))
            kept = ~failed & forest.accepts(lengths)
            return [*(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(failed), pa.array(lengths.min(1, initial=np.inf)), pa.array(kept)]

        return rules

    new = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, path_length double, kept boolean"
    return map_texts(docs, make, new, keep, text_column)
