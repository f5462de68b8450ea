"""Clusters of vectors around centroids that a vantage-point tree finds.

Vectors are turned into integers, so distances, sums and means are exact and a rerun on other
machines gives the same clusters. In each round the driver builds a tree over the centroids and
broadcasts it. Every vector then searches it best first: the branch whose nearest possible
centroid is closest comes next, and branches that cannot hold one as near as the best found are
left out. A branch that could hold one exactly as near is searched, since the lower number wins a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import saved

SCALE = 256
#: Centroids that a leaf of the tree holds at most.
LEAF = 4
#: Vectors that search the tree together.
BLOCK = 4096
#: Components whose squared distances still add up exactly in 64 bits.
LARGEST = 1 << 27
#: Distances are compared with this much room for rounding, so that no branch is left out wrongly.
ROOM = 1e-9


@dataclass
class Tree:
    """A vantage-point tree over centroids; node 0 is the root.

    An inner node has a vantage point and two children, each with the smallest and largest distance
    of its centroids from that point. A leaf has the numbers of its centroids.
    """

    centroids: np.ndarray
    leaves: list[np.ndarray | None] = field(default_factory=list)
    vantage: list[int] = field(default_factory=list)
    children: list[list[tuple[int, float, float]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.leaves)
        self.leaves.append(members if len(members) <= LEAF else None)
        self.vantage.append(int(members[0]))
        self.children.append([])
        if len(members) > LEAF:
            away = np.sqrt(squared(self.centroids[members], self.centroids[members[0]]).astype(np.float64))
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                self.children[node].append((self._grow(np.sort(members[half])), away[half].min(), away[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of several, and the squared distance."""
        n = len(vectors)
        number, distance = np.full(n, len(self.centroids)), np.full(n, np.iinfo(np.int64).max)
        least = np.full((n, len(self.leaves)), np.inf)  # of each open branch: how near its centroids can be
        least[:, 0] = 0.0
        active = np.arange(n)
        while len(active):
            branch = least[active].argmin(axis=1)
            bound = least[active, branch]
            radius = np.sqrt(distance[active].astype(np.float64))
            open_ = bound <= radius + ROOM * (1 + radius)
            active, branch, bound = active[open_], branch[open_], bound[open_]
            least[active, branch] = np.inf
            for node in np.unique(branch):
                at, own = active[branch == node], bound[branch == node]
                leaf = self.leaves[node]
                if leaf is None:
                    away = np.sqrt(squared(vectors[at], self.centroids[self.vantage[node]]).astype(np.float64))
                    for child, low, high in self.children[node]:
                        least[at, child] = np.maximum(own, np.maximum(low - away, away - high) - ROOM * (1 + away + high))
                    continue
                for centroid in leaf:
                    found = squared(vectors[at], self.centroids[centroid])
                    closer = (found < distance[at]) | ((found == distance[at]) & (centroid < number[at]))
                    number[at[closer]], distance[at[closer]] = centroid, found[closer]
        return number, distance


def squared(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors from one of them."""
    apart = vectors - other
    return np.einsum("ij,ij->i", apart, apart)


def _integers(column: pa.ListArray, size: int) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} have no exact distance in 64 bits")
    return values.astype(np.int64).reshape(-1, size)


def whole_vectors(df: DataFrame, vector: str, size: int) -> DataFrame:
    """The rows of ``df`` whose vector has ``size`` components, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))  # NaN is above infinity
    return df.where((F.size(vector) == size) & finite)


def first_centroids(df: DataFrame, key: str, vector: str, size: int, clusters: int, seed: str) -> np.ndarray:
    """The vectors of the rows with the smallest SHA-256 of seed and key; equal keys in order of their vectors."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = df.select(place.alias("place"), F.col(vector).alias("vector")).orderBy("place", "vector").limit(clusters).collect()
    return _integers(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of the vectors nearest to it."""
    clusters, size = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(Tree(centroids))
    names = ["cluster", "place", "total", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros((clusters, size), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            found = _integers(batch.column(0), size)
            for begin in range(0, len(found), BLOCK):
                part = found[begin : begin + BLOCK]
                number, _ = tree.value.nearest(part)
                np.add.at(totals, number, part)
                n += np.bincount(number, minlength=clusters)
        held = np.flatnonzero(n)
        columns = np.repeat(held, size), np.tile(np.arange(size), len(held)), totals[held].ravel(), np.repeat(n[held], size)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    # One row for each centroid's component: their number does not grow with the vectors.
    sums = vectors.mapInArrow(run, ", ".join(f"{c} long" for c in names)).groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, size: int, folder: str, clusters: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each whole vector.

    Rows without a whole vector of ``size`` components have no row. Components are scaled and rounded
    down to integers. With fewer vectors than ``clusters`` each is a centroid at first; a centroid that
    loses all its vectors stays where it is. Repeated rows count as often as they occur. The result is
    written below ``folder``.
    """
    whole = whole_vectors(df, vector, size)
    centroids = first_centroids(whole, key, vector, size, clusters, seed)
    values = whole.select(F.col(vector).cast("array<double>"))
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(values, centroids)
    tree = df.sparkSession.sparkContext.broadcast(Tree(centroids) if len(centroids) else None)
    names = [key, "cluster", "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _integers(batch.column(1), size)
            for begin in range(0, len(found), BLOCK):
                number, distance = tree.value.nearest(found[begin : begin + BLOCK])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, BLOCK), pa.array(number, pa.int32()), pa.array(distance)], names)

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, cluster int, distance long"
    placed = saved(whole.select(key, F.col(vector).cast("array<double>")).mapInArrow(run, schema), f"{folder}/placed")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    each = df.sparkSession.createDataFrame([(i, inertia[i], digests[i]) for i in inertia], "cluster int, cluster_inertia long, centroid_sha256 string")
    total = F.lit(sum(inertia.values())).cast("long").alias("inertia")
    return placed.join(F.broadcast(each), "cluster").select(key, "cluster", "distance", "cluster_inertia", total, "centroid_sha256")
