"""Exact top-k search by inner product with cover trees on both sides.

Queries and candidates are dealt into blocks, and every pair of blocks is one
task.  There, both sides are indexed by trees whose nodes know a centre and a
covering radius.  A pair of nodes bounds every score between them; it is
dropped once that bound is below the worst k-th score among its queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.storage import stored

K = 10
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 20_000
QUERY_LEAF = 16
CANDIDATE_LEAF = 256
FAN = 16


@dataclass
class Node:
    """Points covered by a ball, either listed or divided among children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """Nodes halve their radius level by level: centres are taken farthest
    first until all points are covered or ``FAN`` are chosen, then every point
    joins its nearest centre and the radius is measured."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(0)
    away = np.sqrt(((own - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, member = away + np.inf, np.zeros(len(rows), np.int64)
    for i in range(FAN):
        pick = int(np.argmax(nearest if i else away))
        distance = np.sqrt(((own - own[pick]) ** 2).sum(1))
        closer = distance < nearest
        nearest[closer], member[closer] = distance[closer], i
        if nearest.max() <= node.radius / 2 and i:
            break
    node.children = [cover_tree(points, leaf, rows[member == i]) for i in range(FAN) if (member == i).any()]
    return node


class DualSearch:
    """The ``k`` best candidates of every query, by score, then smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.candidates, self.ids, self.k = queries, query_ids, candidates, candidate_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(candidates):
            self.descend(cover_tree(queries, QUERY_LEAF), [cover_tree(candidates, CANDIDATE_LEAF)])

    def bounds(self, q: Node, nodes: list[Node]) -> np.ndarray:
        """No score between ``q`` and each node exceeds its bound."""
        centres = np.stack([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        bound = centres @ q.centre + q.radius * np.sqrt((centres**2).sum(1)) + radii * np.sqrt((q.centre**2).sum()) + q.radius * radii
        return bound + 1e-9 * np.abs(bound) + 1e-6

    def descend(self, q: Node, nodes: list[Node]) -> None:
        bound = self.bounds(q, nodes)
        for i in np.argsort(-bound):
            if bound[i] < self.scores[q.rows, -1].min():
                return
            if q.children:
                for child in q.children:
                    self.descend(child, nodes[i].children or [nodes[i]])
            elif nodes[i].children:
                self.descend(q, nodes[i].children)
            else:
                self.compare(q.rows, nodes[i].rows)

    def compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.candidates[others].T
        ids = np.broadcast_to(self.ids[others], scores.shape)
        scores = np.where(ids == self.query_ids[rows][:, None], -np.inf, scores)
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asked, held = (np.stack(side["vector"].to_numpy()).astype(float) for side in (queries, candidates))
        result = DualSearch(asked, queries["vec_id"].to_numpy(), held, candidates["vec_id"].to_numpy(), k)
        rows, places = np.nonzero(np.isfinite(result.scores))
        return pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[rows], "vec_id": result.found[rows, places], "score": result.scores[rows, places].astype(np.int64)})

    return search


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with every component x as ``floor(scale * x)``.
    Vectors that are NULL or hold NULL or non-finite components are left out;
    rows listed twice count once."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken)
    return usable.select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).distinct()


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products.

    Both inputs are ``(vec_id, vector)`` with whole numbers small enough for
    exact sums in double precision.  A query never finds its own id; ties go to
    the smaller id; vectors only meet others of their length.  Fewer candidates
    than ``k`` give fewer rows, and empty tables none."""
    length = F.size("vector").alias("length")

    def dealt(side: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-side.count() // size))
        return side.select("vec_id", "vector", length, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)), blocks

    asked, query_blocks = dealt(queries, QUERY_BLOCK, "q")
    held, candidate_blocks = dealt(vectors, CANDIDATE_BLOCK, "c")
    asked = asked.withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long"))))
    held = held.withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    keys = ["length", "q", "c"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(embeddings: DataFrame, every: int = 100, scale: int = 1024, k: int = K) -> DataFrame:
    """:func:`exact_top_k` over ``embeddings(vec_id, embedding)``; the queries
    are the rows whose ``vec_id`` is divisible by ``every``."""
    vectors = stored(whole_vectors(embeddings, scale))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
