"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over the words, and beginnings of words,
that go with one label more than chance allows.  The examples lie in an
inverted index whose postings are cut into blocks; each term knows its largest
weight in each block.  Those bound the cosine that a block can give, so a search
visits blocks from the highest bound down and stops where no better neighbour
can follow: the nearest examples are exact.  They vote by closeness, and the
votes are calibrated on the examples themselves, each one left out of its own
neighbours.  The neighbours come with the score as its evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.labels import labelled_documents
from caremart.llm.text import SpanHashes, map_texts, slices, utf8, word_bounds
from caremart.sources.tables import materialize

MAX_EXAMPLES, MAX_TERMS, LEAST_DOCUMENTS = 10_000, 4_096, 5
#: Terms count that go with a label far more than chance allows; weaker ones cost more than they tell.
LEAST_CHI2 = 40.0
STEMS = (4, 6)
BLOCK, NEIGHBOURS, SEARCHES = 64, 10, 512


def _known(terms: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted ``terms``, and where each of those lies."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    own = np.flatnonzero(terms[at] == term)
    return own, at[own]


def term_counts(texts: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of every distinct term of every text, or of those in the sorted array ``only``.

    Terms are runs of letters and digits in lower case (A-Z), and their first 4 and 6 bytes."""
    data, bounds = utf8(texts)
    letter = (data >= 128) | ((data >= 48) & (data <= 57)) | (((data | 32) >= 97) & ((data | 32) <= 122))
    start, end = word_bounds(data, bounds, letter)
    doc, hashes = np.searchsorted(bounds, start, "right") - 1, SpanHashes(data, fold_case=True)
    docs, terms = [doc], [hashes(start, end)]
    for size in STEMS:
        own = end - start > size
        docs.append(doc[own])
        terms.append(hashes(start[own], start[own] + size) ^ np.uint64(size))
    doc, term = np.concatenate(docs), np.concatenate(terms)
    if only is not None:
        own, _ = _known(only, term.view(np.int64))
        doc, term = doc[own], term[own]
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])])[: len(term)])
    return doc[first], term[first].view(np.int64), np.diff(np.append(first, len(term)))


@dataclass
class Examples:
    """The index.  ``terms`` is sorted; examples are numbered, and BLOCK of them in a row make a block.

    ``postings`` has for each block the terms in it, and term, example and weight of its
    entries; ``tops`` has the largest weight of each term in each block."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    tops: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    bare: float = 0.5
    scale: tuple[float, float] = (1.0, 0.0)

    def vectors(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Term numbers and weights (of length 1 together) of each text that has any term of the index."""
        own, at = _known(self.terms, term)
        doc, weight = doc[own], (1 + np.log(count[own])) * self.idf[at]
        cuts = np.concatenate([[0], np.flatnonzero(doc[1:] != doc[:-1]) + 1, [len(doc)]]) if len(doc) else [0]
        return {int(doc[s]): (at[s:e], weight[s:e] / np.linalg.norm(weight[s:e])) for s, e in zip(cuts[:-1], cuts[1:], strict=True)}

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Build the postings of each block, and the largest weight of each term in it."""
        self.postings, self.tops = [], np.zeros((len(self.terms), -(-len(vectors) // BLOCK)))
        for block in range(self.tops.shape[1]):
            part = vectors[block * BLOCK : (block + 1) * BLOCK]
            term, weight = (np.concatenate([v[k] for v in part]) for k in (0, 1))
            held, at = np.unique(term, return_inverse=True)
            self.postings.append((held, at, np.repeat(np.arange(len(part)), [len(t) for t, _ in part]), weight))
            np.maximum.at(self.tops[:, block], term, weight)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the examples of the highest cosine, ties to the earlier example, and their cosines; only those over 0."""
        for start in range(0, len(vectors), SEARCHES):
            rows, scores = self._search(vectors[start : start + SEARCHES], count)
            for own, score in zip(rows, scores, strict=True):
                yield own[score > 0], score[score > 0]

    def _search(self, vectors: list[tuple[np.ndarray, np.ndarray]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector visits its blocks from the highest bound down, and those that are at the same block go together.

        A round takes as many blocks as all before it; a block whose bound is under the last score held is left out."""
        asked = np.zeros((len(vectors), len(self.terms)))
        for k, (term, weight) in enumerate(vectors):
            asked[k, term] = weight
        bounds = asked @ self.tops
        place = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        rows, scores = np.full((len(vectors), count), len(self.ids)), np.zeros((len(vectors), count))
        low, high = 0, 1
        while low < len(self.postings):
            due = (place >= low) & (place < high) & (bounds > 0) & (bounds >= scores[:, -1:] - 1e-9)
            for block in np.flatnonzero(due.any(0)):
                own = np.flatnonzero(due[:, block] & (bounds[:, block] >= scores[:, -1] - 1e-9))
                held, at, row, weight = self.postings[block]
                dense = np.zeros((len(held), BLOCK))
                dense[at, row] = weight
                found = (asked[np.ix_(own, held)] @ dense).round(9)
                names = np.where(found > 0, block * BLOCK + np.arange(BLOCK), len(self.ids))
                found, names = np.hstack([scores[own], found]), np.hstack([rows[own], names])
                best = np.lexsort((names, -found), axis=1)[:, :count]
                scores[own], rows[own] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
            low, high = high, 2 * high
        return rows, scores

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of label 1 among neighbours, each weighing the inverse of its distance, drawn to the bare share."""
        weight = scores / (1.05 - np.minimum(scores, 1))
        return float((weight @ self.labels[rows] + 0.5 * self.bare) / (weight.sum() + 0.5))

    def calibrated(self, vote: np.ndarray) -> np.ndarray:
        logit = np.log(np.clip(vote, 1e-4, 1 - 1e-4) / (1 - np.clip(vote, 1e-4, 1 - 1e-4)))
        return 1 / (1 + np.exp(-(self.scale[0] * logit + self.scale[1])))


def _calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic fit of the labels to the votes' log odds, held near (1, 0)."""
    x = np.stack([np.log(np.clip(votes, 1e-4, 1 - 1e-4) / (1 - np.clip(votes, 1e-4, 1 - 1e-4))), np.ones(len(votes))], 1)
    start = beta = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (labels - p) - (beta - start)
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return max(float(beta[0]), 0.1), float(beta[1])


def fit_examples(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_EXAMPLES, id_column: str = "doc_id", text_column: str = "text"
) -> Examples:
    """Index labelled documents; ``labels`` holds (id column, 0 or 1).

    At most max_rows documents are used, those with the smallest hashed ids.
    Document frequencies are counted over all of ``docs``.  Without labelled
    rows every score is a half."""
    chosen = labelled_documents(docs, labels, max_rows, id_column, text_column).dropDuplicates(["id"])
    kind = chosen.schema["id"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            doc, term, count = term_counts(b.column("text"))
            at = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(at), b.column("label").cast(pa.int64()).take(at), pa.array(term), pa.array(count)], names=["id", "label", "term", "n"]
            )

    held = materialize(spark, chosen.mapInArrow(describe, f"id {kind}, label long, term long, n long"), "example-terms")
    known = chosen.select("id", "label").toPandas().sort_values("id")
    total, positive = len(known), int(known["label"].sum()) if len(known) else 0
    if not total:
        return Examples(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
    # Chi-square of term and label: (ad - bc)^2 N / (row and column sums).
    d, p = F.col("d").cast("double"), F.col("p").cast("double")
    chi2 = F.pow(p * (total - positive) - (d - p) * positive, 2) * total / (d * (total - d + 0.5) * (positive + 0.5) * (total - positive + 0.5))
    terms = held.groupBy("term").agg(F.count("*").alias("d"), F.sum("label").alias("p")).filter(F.col("d") >= LEAST_DOCUMENTS)
    terms = terms.withColumn("chi2", chi2).filter(F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "term").limit(MAX_TERMS)
    found = np.sort(terms.select("term").toPandas()["term"].to_numpy(np.int64))

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros(len(found) + 1, np.int64), 0
        for b in slices(batches):
            _, term, _ = term_counts(b.column("text"), found)
            sums += np.bincount(_known(found, term)[1], minlength=len(sums))
            rows += b.num_rows
        sums[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["k", "n"])

    counted = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(frequencies, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))
    n = counted.orderBy("k").toPandas()["n"].to_numpy(np.float64)
    examples = Examples(found, np.log((2 + n[-1]) / (1 + n[:-1])), np.zeros(0), np.zeros(0))

    def among_found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.take(pa.array(_known(found, b.column("term").to_numpy())[0]))

    rows = held.mapInArrow(among_found, held.schema).orderBy("id").toPandas()
    number = known.reset_index(drop=True).reset_index().set_index("id")["index"]
    rows["doc"] = rows["id"].map(number)
    rows = rows.sort_values(["doc", "term"])
    vectors = examples.vectors(*(rows[c].to_numpy(np.int64) for c in ("doc", "term", "n")))
    # Examples with the same strongest term lie side by side, so that blocks differ in their bounds.
    order = sorted(vectors, key=lambda k: (int(vectors[k][0][vectors[k][1].argmax()]), k))
    all_ids, all_labels = known["id"].to_numpy(), known["label"].to_numpy(np.float64)
    examples.ids, examples.labels = all_ids[order], all_labels[order]
    bare = np.setdiff1d(np.arange(total), order)
    examples.bare = float((all_labels[bare].sum() + 0.5 * positive / total) / (len(bare) + 0.5))
    examples.index([vectors[k] for k in order])
    votes = []
    for k, (near, scores) in enumerate(examples.nearest([vectors[doc] for doc in order], NEIGHBOURS + 1)):
        votes.append(examples.vote(near[near != k][:NEIGHBOURS], scores[near != k][:NEIGHBOURS]))
    votes += [examples.bare] * len(bare)
    examples.scale = _calibration(np.array(votes), np.concatenate([examples.labels, all_labels[bare]]))
    return examples


def score_toxicity(docs: DataFrame, examples: Examples, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row (all by default), its score and its evidence.

    score is the probability of label 1; evidence lists the ids of the nearest
    labelled examples, the closest first.  Null and empty texts, and texts
    without any term of the index, get the share of label 1 among examples of
    that kind and no evidence.  Repeated rows are scored alike; input columns
    with the names of new ones are replaced.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def score(texts: pa.Array) -> list[pa.Array]:
            votes, evidence = np.full(len(texts), examples.bare), [[]] * len(texts)
            vectors = examples.vectors(*term_counts(texts, examples.terms))
            for k, (rows, scores) in zip(vectors, examples.nearest(list(vectors.values()), NEIGHBOURS), strict=True):
                votes[k], evidence[k] = examples.vote(rows, scores), [str(i) for i in examples.ids[rows]]
            return [pa.array(examples.calibrated(votes)), pa.array(evidence, pa.list_(pa.string()))]

        return score

    return map_texts(docs, make, "score double, evidence array<string>", keep, text_column)
