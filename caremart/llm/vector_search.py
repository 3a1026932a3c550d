"""Exact search for the vectors of highest inner product, with ball trees.

The vectors are dealt to shards of bounded size, and queries meet each shard in
blocks.  A shard's vectors form a tree of balls: no vector in a ball has a
higher product with a query than the centre's and the radius times the query's
length.  A search visits balls from the highest bound down and stops at the
current k-th score.  Every query first searches one shard; the k-th score found
there goes with it to all others, which can skip most of their balls at once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.sources.tables import materialize

SHARD_ROWS, QUERY_ROWS, LEAF = 8_192, 8_192, 64


class BallTree:
    """Balls over integer vectors; node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.nodes: dict[int, tuple[np.ndarray, float, int, np.ndarray | None]] = {}
        todo = [(0, np.arange(len(ids)))]
        while todo:
            node, rows = todo.pop()
            own = vectors[rows].astype(np.float64)
            centre = own.mean(0)
            apart = np.linalg.norm(own - centre, axis=1)
            leaf = len(rows) <= LEAF
            self.nodes[node] = (centre, float(apart.max()), int(ids[rows].min()), rows if leaf else None)
            if not leaf:
                # Cut across the line from the farthest vector to the one farthest from it.
                one = own[apart.argmax()]
                along = own @ (own[np.linalg.norm(own - one, axis=1).argmax()] - one)
                order = np.argsort(along, kind="stable")
                todo += [(2 * node + 1, rows[order[: len(rows) // 2]]), (2 * node + 2, rows[order[len(rows) // 2 :]])]

    def _bound(self, node: int, query: np.ndarray, length: float) -> float:
        centre, radius, _, _ = self.nodes[node]
        return float(query @ centre + length * radius) * (1 + 1e-12) + 1e-6

    def search(self, own_id: int, query: np.ndarray, count: int, least: int | None) -> list[tuple[int, int]]:
        """(score, -id) of the best rows but own_id, ties to smaller ids; rows under ``least`` are left out."""
        length, best = float(np.linalg.norm(query.astype(np.float64))), []
        todo = [(-self._bound(0, query, length), 0)]
        while todo:
            bound, node = heapq.heappop(todo)
            floor = best[0][0] if len(best) == count else least
            if floor is not None and -bound < floor:
                break
            _, _, first, rows = self.nodes[node]
            if len(best) == count and np.floor(-bound) == best[0][0] and -first < best[0][1]:
                continue  # at best a tie, and all ids are larger
            if rows is None:
                for k in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(todo, (-self._bound(k, query, length), k))
                continue
            for score, k in zip((self.vectors[rows] @ query).tolist(), self.ids[rows].tolist(), strict=True):
                if k != own_id and (least is None or score >= least):
                    if len(best) < count:
                        heapq.heappush(best, (score, -k))
                    elif (score, -k) > best[0]:
                        heapq.heapreplace(best, (score, -k))
        return best


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id column, score): for each query row the other rows of highest inner product.

    Components x count as floor(1024 * x).  Rows with a null id, a null vector, or
    a null or non-finite component take no part; repeated rows count once, and
    rows with an empty vector have no products.  Vectors of different length do
    not meet.  Ties go to smaller ids.
    """
    component = F.col(vector_column)
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * 1024))
    rows = vectors.filter(F.col(id_column).isNotNull() & component.isNotNull() & (F.size(component) > 0) & usable)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("v"), is_query.alias("q")).distinct()
    rows = materialize(spark, rows.withColumn("size", F.size("v")), "search-vectors")
    sums = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    shards, blocks = max(1, -(-sums["n"] // SHARD_ROWS)), max(1, -(-(sums["q"] or 0) // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    dealt = rows.select("size", shard.alias("shard"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "id", "v")
    queries = rows.filter("q").select("size", "id", "v", block.alias("block"), shard.alias("home"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            tree = BallTree(left["id"].to_numpy(), np.stack(left["v"].to_numpy()))
            for own, query, least in zip(right["id"].to_pylist(), right["v"].to_numpy(), right["least"].to_pylist(), strict=True):
                out += [(own, -k, score) for score, k in tree.search(own, query, count, least)]
        columns = np.array(out, np.int64).reshape(-1, 3)
        return pa.table({"query_id": columns[:, 0], "id": columns[:, 1], "score": columns[:, 2]})

    def meet(asked: DataFrame) -> DataFrame:
        keys = ["size", "shard", "block"]
        asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))  # both sides come from one table
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")

    home = materialize(spark, meet(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))), "search-home")
    # The k-th score of the home shard, where it has as many rows.
    least = home.groupBy("query_id").agg(F.when(F.count("*") >= count, F.min("score")).alias("least")).withColumnRenamed("query_id", "id")
    away = queries.join(least, "id", "left").withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))).filter("shard <> home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = home.union(meet(away)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
