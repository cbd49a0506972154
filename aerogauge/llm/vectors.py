"""Exact and approximate inner-product search over tables of vectors.

Both searches lay a stated set of queries against all vectors in blocks.
Vectors are dealt to shards of bounded size, indexed for each block of queries.
Each cell of the work grid takes one block of queries through a share of the
shards, one after another, and carries the best scores found so far from
shard to shard, so that later shards are pruned harder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogauge.session import checkpoint_root, ship_package

SHARD_ROWS = 4096
QUERY_ROWS = 1024
LANES = 12
PACKED = "block int, dim int, ids binary, data binary"
# A packed block of vectors: ids and a matrix with one row per vector.
Block = tuple[np.ndarray, np.ndarray]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with an id and a vector whose components are all finite numbers."""
    finite = "forall(_v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (
        vectors.select(F.col(key).cast("long").alias("_id"), F.col(vector).cast("array<double>").alias("_v"))
        .where("_id is not null and size(_v) > 0").where(finite)
    )


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows dealt at random to blocks, each block one row."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_id")
        data = np.stack(group["_v"].to_numpy())
        return pd.DataFrame({"block": [group["_block"].iloc[0]], "dim": [data.shape[1]],
                             "ids": [group["_id"].to_numpy(np.int64).tobytes()], "data": [data.tobytes()]})

    return (
        rows.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int"))
        .withColumn("_dim", F.size("_v"))
        .groupBy("_block", "_dim").applyInPandas(pack, PACKED)
    )


def _unpack(row) -> Block:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.data).reshape(-1, row.dim)


def best(scores: np.ndarray, ids: np.ndarray, more: np.ndarray, more_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of two lists per query, highest score first, ties to smaller ids."""
    k = scores.shape[1]
    scores = np.concatenate([scores, more], axis=1)
    ids = np.concatenate([ids, np.broadcast_to(more_ids, more.shape)], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(queries: DataFrame, vectors: DataFrame, k: int, prepare: Callable[[np.ndarray], np.ndarray],
            visit: Callable) -> DataFrame:
    """The k best vectors for every query by ``visit``, which takes one block of
    queries and one shard and improves the scores and ids found so far."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n, q = vectors.count(), queries.count()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-q // QUERY_ROWS))
    lanes = min(LANES, shards)
    asked = _packed(queries, blocks).select(
        F.col("block").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        F.lit(-1).alias("shard"), "dim", "ids", "data")
    held = _packed(vectors, shards).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("asked"), (F.col("block") % lanes).alias("lane"),
        F.col("block").alias("shard"), "dim", "ids", "data")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                here = (row.asked, row.lane, row.dim)
                if here != cell:
                    if cell and block:
                        yield _listed(*block)
                    cell, block = here, None
                ids, data = _unpack(row)
                data = prepare(data)
                if row.shard < 0:
                    block = (ids, data, np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max))
                elif block:
                    block = (*block[:2], *visit(*block, ids, data))
        if cell and block:
            yield _listed(*block)

    grid = asked.unionByName(held).repartition(blocks * lanes, "asked", "lane", "dim")
    found = grid.sortWithinPartitions("asked", "lane", "dim", "shard").mapInPandas(
        run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _listed(ids: np.ndarray, data: np.ndarray, scores: np.ndarray, found: np.ndarray) -> pd.DataFrame:
    some = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(ids, some.sum(1)), "vec_id": found[some], "score": scores[some]})


# ---- exact: ball trees -------------------------------------------------------

def _balls(data: np.ndarray, rows: np.ndarray, leaf: int) -> tuple:
    """A ball tree as nested (centre, radius, rows, children)."""
    points = data[rows]
    centre = points.mean(0)
    radius = float(np.sqrt(((points - centre) ** 2).sum(1).max()))
    if len(rows) <= leaf or radius == 0:
        return centre, radius, rows, ()
    far = points[((points - centre) ** 2).sum(1).argmax()]
    other = points[((points - far) ** 2).sum(1).argmax()]
    side = np.argsort(points @ (other - far), kind="stable")
    half = len(rows) // 2
    return centre, radius, rows, (_balls(data, rows[side[:half]], leaf), _balls(data, rows[side[half:]], leaf))


def _descend(node: tuple, ids: np.ndarray, asked: np.ndarray, norms: np.ndarray, scores: np.ndarray,
             found: np.ndarray, held: np.ndarray, data: np.ndarray, active: np.ndarray) -> None:
    """Branch and bound: a ball is left out for each query whose k-th score is
    above the largest inner product that the ball can hold."""
    centre, radius, rows, children = node
    bound = asked[active] @ centre + norms[active] * radius
    active = active[bound + 1e-9 * np.abs(bound) + 1e-6 >= scores[active, -1]]
    if not len(active):
        return
    if children:
        near = sorted(children, key=lambda c: -float((asked[active] @ c[0]).mean() + norms[active].mean() * c[1]))
        for child in near:
            _descend(child, ids, asked, norms, scores, found, held, data, active)
        return
    more = asked[active] @ data[rows].T
    more[held[rows][None, :] == ids[active][:, None]] = -np.inf
    some = (more >= scores[active, -1][:, None]).any(1)
    active, more = active[some], more[some]
    if len(active):
        scores[active], found[active] = best(scores[active], found[active], more, held[rows])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, leaf: int = 128,
                key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest integer inner product for every query.

    A component x counts as floor(scale * x). Every vector but the query's own
    is a candidate; ties go to the smaller id. Vectors that are null, empty or
    hold null or non-finite components take no part, and vectors meet only
    those of the same length. Products are exact up to 2^53.
    Columns: query_id, rank (from 1), vec_id, score (long).
    """

    def visit(ids, asked, scores, found, held, data):
        scores, found = scores.copy(), found.copy()
        tree = _balls(data, np.arange(len(data)), leaf)
        _descend(tree, ids, asked, np.sqrt((asked ** 2).sum(1)), scores, found, held, data, np.arange(len(ids)))
        return scores, found

    hits = _search(usable(queries, key, vector), usable(vectors, key, vector), k,
                   lambda data: np.floor(scale * data), visit)
    return hits.withColumn("score", F.col("score").cast("long"))


# ---- approximate: stable projections and kd-trees ----------------------------

def chi_square_point(share: float, dims: int) -> float:
    """Where the chi-square distribution with an even number of degrees of
    freedom reaches ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def _leaves(points: np.ndarray, rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The leaves of a kd-tree, split at the median of the widest dimension."""
    if len(rows) <= leaf:
        return [rows]
    axis = np.ptp(points[rows], axis=0).argmax()
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    half = len(rows) // 2
    return _leaves(points, rows[:half], leaf) + _leaves(points, rows[half:], leaf)


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, dims: int = 8, confidence: float = 0.97,
                    leaf: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the k vectors with the largest inner product for every query.

    Vectors get one more component that gives all of them the same length, so
    that the largest inner product is the nearest point, and are projected to
    ``dims`` (even) Gaussian directions. Each query takes the projected points
    of a kd-tree nearest first and computes their true products. A squared
    projected distance over the true one follows a chi-square distribution, so
    the query stops once a point as near as its k-th would have been met with
    probability ``confidence``. What is found is exact; a few may be missed.

    Every vector but the query's own is a candidate; ties go to the smaller
    id. Vectors that are null, empty, zero or hold null or non-finite
    components take no part. Columns: query_id, rank, vec_id, score (double).
    """
    nonzero = "exists(_v, x -> x <> 0)"
    pool, asked_rows = usable(vectors, key, vector).where(nonzero), usable(queries, key, vector).where(nonzero)
    square = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x * x)
    largest = (pool.agg(F.max(square)).first()[0] or 1.0) * (1 + 1e-9)
    stop = chi_square_point(confidence, dims)

    def visit(ids, asked, scores, found, held, data):
        scores, found = scores.copy(), found.copy()
        axes = np.random.default_rng(dims).standard_normal((data.shape[1] + 1, dims))
        lift = np.sqrt(np.maximum(largest - (data ** 2).sum(1), 0))
        points = data @ axes[:-1] + lift[:, None] * axes[-1]
        length = np.sqrt((asked ** 2).sum(1))
        # Queries are scaled to the vectors' common length, which keeps their order.
        grow = math.sqrt(largest) / length
        at = (asked * grow[:, None]) @ axes[:-1]
        parts = _leaves(points, np.arange(len(data)), leaf)
        low = np.stack([points[p].min(0) for p in parts])
        high = np.stack([points[p].max(0) for p in parts])
        gap = np.zeros((len(ids), len(parts)))
        for d in range(dims):
            gap += np.maximum(np.maximum(low[None, :, d] - at[:, d, None], at[:, d, None] - high[None, :, d]), 0) ** 2
        order = np.argsort(gap, axis=1)
        gap = np.take_along_axis(gap, order, 1)
        turn, width = 0, 1
        while turn < len(parts):
            # True squared distance of the k-th found; infinite until there are k.
            kth = np.maximum(2 * largest - 2 * scores[:, -1] * grow, 0)
            active = np.flatnonzero(gap[:, turn] <= stop * kth)
            if not len(active):
                break
            part = order[active, turn:turn + width]
            who = np.repeat(active, part.shape[1])
            by = np.argsort(part.ravel(), kind="stable")
            who, which = who[by], part.ravel()[by]
            for start, end in zip(*(lambda s: (s, np.append(s[1:], len(which))))(
                    np.flatnonzero(np.append(True, which[1:] != which[:-1])))):
                rows, some = parts[which[start]], who[start:end]
                # einsum adds in the same order for every pair, so equal vectors tie exactly.
                more = np.einsum("qd,nd->qn", asked[some], data[rows])
                more[held[rows][None, :] == ids[some][:, None]] = -np.inf
                better = (more >= scores[some, -1][:, None]).any(1)
                some = some[better]
                if len(some):
                    scores[some], found[some] = best(scores[some], found[some], more[better], held[rows])
            turn, width = turn + width, min(2 * width, 8)
        return scores, found

    return _search(asked_rows, pool, k, lambda data: data, visit)
