"""Hard negatives for contrastive training, found through an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; a pair of codes is
a cell. The inner product of a query with anything in a cell lies within the
sum of two half scores, each a product with the code and a margin for the
half's radius. So cells are visited by falling bounds until no other cell can
hold a better match.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerogauge.session import run_folder, ship_package

CELL_ROWS = 128
MOST_CODES = 256
SHARD_BYTES = 4 << 20
QUERY_ROWS = 1024
FOUND = "query_id long, lo double, hi double, vec_id long, score double"


class Index(NamedTuple):
    """Codebooks of both halves; the codes, radii and shard of every cell."""

    left: np.ndarray
    right: np.ndarray
    cells: pd.DataFrame


def _codes(half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest code of every row, and how far it is."""
    square = (half ** 2).sum(1)[:, None] - 2 * half @ book.T + (book ** 2).sum(1)
    code = square.argmin(1)
    return code, np.sqrt(((half - book[code]) ** 2).sum(1))


def _codebook(half: np.ndarray, codes: int, steps: int = 8) -> np.ndarray:
    """Centres of a sample by k-means."""
    book = half[np.random.default_rng(codes).choice(len(half), min(codes, len(half)), replace=False)]
    for _ in range(steps):
        code, _ = _codes(half, book)
        count = np.bincount(code, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, code, half)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def _usable(vectors: DataFrame, scale: int, key: str, vector: str, label: str) -> DataFrame:
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    return vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)).where(finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("v"))


def _build(spark: SparkSession, rows: DataFrame, dim: int, total: int, sample: int, folder: str) -> tuple[Index, DataFrame]:
    """Fits the codebooks on at most ``sample`` rows, places all rows in cells
    and packs runs of cells into shards, each one row of a written table."""
    cut = dim // 2
    drawn = np.stack(rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()["v"].to_numpy())
    codes = int(min(MOST_CODES, max(1, math.sqrt(total / CELL_ROWS))))
    left, right = _codebook(drawn[:, :cut], codes), _codebook(drawn[:, cut:], codes)

    def place(batches):
        for batch in batches:
            v = np.stack(batch["v"].to_numpy())
            (a, ra), (b, rb) = _codes(v[:, :cut], left), _codes(v[:, cut:], right)
            yield batch.assign(a=a, b=b, ra=ra, rb=rb)

    path = os.path.join(folder, "placed")
    rows.mapInPandas(place, "id long, label string, v array<double>, a int, b int, ra double, rb double").write.parquet(path)
    placed = spark.read.parquet(path)
    # At most one row per pair of codes.
    cells = placed.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.max("ra").alias("ra"), F.max("rb").alias("rb")).orderBy("a", "b").toPandas()
    room = max(1, SHARD_BYTES // (8 * dim))
    cells["parts"] = -(-cells["n"] // room)
    # Small cells share a shard; a cell larger than a shard gets several.
    shard = filled = 0
    first = []
    for n, parts in zip(cells["n"], cells["parts"]):
        if filled + n > room and filled:
            shard, filled = shard + 1, 0
        first.append(shard)
        shard, filled = (shard + parts, 0) if parts > 1 else (shard, filled + n)
    cells["shard"] = first
    to = spark.createDataFrame(cells[["a", "b", "shard", "parts"]].rename(columns={"a": "_a", "b": "_b"}))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["a", "b", "id"])
        return pd.DataFrame({
            "shard": [group["shard"].iloc[0]], "label": [group["label"].tolist()],
            **{c: [group[c].to_numpy(np.int64).tobytes()] for c in ("id", "a", "b")},
            "v": [np.stack(group["v"].to_numpy()).tobytes()]})

    path = os.path.join(folder, "shards")
    (
        placed.join(F.broadcast(to), (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
        .withColumn("shard", F.col("shard") + F.pmod(F.xxhash64("id"), F.col("parts")))
        .groupBy("shard").applyInPandas(pack, "shard long, label array<string>, id binary, a binary, b binary, v binary")
        .write.parquet(path)
    )
    cells = cells.loc[cells.index.repeat(cells["parts"])]
    cells["shard"] += cells.groupby(["a", "b"]).cumcount()
    return Index(left, right, cells.sort_values(["shard", "a", "b"])), spark.read.parquet(path)


def _route(queries: DataFrame, index: Index, nearest: bool) -> DataFrame:
    """Queries with every shard that may hold a match in one of their windows,
    or with the most promising one only."""
    left, right, cells = index
    cut = left.shape[1]
    a, b, ra, rb = (cells[c].to_numpy() for c in ("a", "b", "ra", "rb"))
    shard, begin = np.unique(cells["shard"].to_numpy(), return_index=True)

    def send(batches):
        for batch in batches:
            for at in range(0, len(batch), 128):
                some = batch.iloc[at:at + 128]
                v = np.stack(some["v"].to_numpy())
                one, two = v[:, :cut], v[:, cut:]
                middle = (one @ left.T)[:, a] + (two @ right.T)[:, b]
                margin = np.sqrt((one ** 2).sum(1))[:, None] * ra + np.sqrt((two ** 2).sum(1))[:, None] * rb
                margin += 1e-6 * (1 + np.abs(middle) + margin)
                high = np.maximum.reduceat(middle + margin, begin, axis=1)
                low = np.minimum.reduceat(middle - margin, begin, axis=1)
                least = np.array([min(w) for w in some["lo"]])[:, None]
                most = np.array([max(w) for w in some["hi"]])[:, None]
                wanted = np.arange(len(shard)) == high.argmax(1)[:, None] if nearest else (high >= least) & (low <= most)
                query, to = np.nonzero(wanted)
                yield some.iloc[query].assign(shard=shard[to])

    return queries.mapInPandas(send, queries.schema.simpleString()[7:-1] + ",shard:long")


def _cells(scores: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[float, int, int]]:
    """All pairs of two lists by falling sum, through a heap of the next pair of each row."""
    first, second = (np.argsort(-s, kind="stable").tolist() for s in scores)
    left, right = (np.sort(-s).tolist() for s in scores)
    heap = [(left[0] + right[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        if j + 1 < len(right):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
        yield -bound, first[i], second[j]


def _visit(query, held: dict, same: bool, k: int) -> list[tuple]:
    """The ``k`` best matches for each window of one query in one shard.

    Cells are scored a few at a time, ever more of them, and after each time
    the search ends if every window is certain of its matches.
    """
    v, cut = query.v, held["left"].shape[1]
    middle = held["left"] @ v[:cut], held["right"] @ v[cut:]
    margin = np.linalg.norm(v[:cut]) * held["left_radius"], np.linalg.norm(v[cut:]) * held["right_radius"]
    low = middle[0] - margin[0], middle[1] - margin[1]
    label = held["labels"].get(query.label, -1)
    windows = list(zip(query.lo, query.hi))
    most = max(query.hi)
    found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in windows]
    waiting, turn = [], 4
    for bound, i, j in chain(_cells((middle[0] + margin[0], middle[1] + margin[1])), [(-np.inf, -1, -1)]):
        bound += 1e-6 * (1 + abs(bound))
        if len(waiting) == turn or i < 0:
            rows = np.concatenate([held["rows"][s:e] for s, e in waiting]) if waiting else held["rows"][:0]
            rows = rows[((held["label"][rows] == label) == same) & (held["id"][rows] != query.id)]
            scores = held["v"][rows] @ v
            for w, (lo, hi) in enumerate(windows):
                old, ids = found[w]
                some = (scores >= (max(lo, old[-1]) if len(old) == k else lo)) & (scores <= hi)
                if some.any():
                    old, ids = np.append(old, scores[some]), np.append(ids, held["id"][rows[some]])
                    best = np.lexsort((ids, -old))[:k]
                    found[w] = old[best], ids[best]
            waiting, turn = [], min(2 * turn, 64)
            if all(bound < lo or (len(f[0]) == k and f[0][-1] > bound) for (lo, _), f in zip(windows, found)):
                break
        cell = held["cells"].get((i, j))
        if cell and low[0][i] + low[1][j] <= most + 1e-6 * (1 + abs(most)):
            waiting.append(cell)
    return [(query.id, lo, hi, i, s) for (lo, hi), f in zip(windows, found) for s, i in zip(*(x.tolist() for x in f))]


def _unpack(row, index: Index) -> dict:
    """A shard as arrays, with the rows of each cell and the radii within it."""
    ids, a, b = (np.frombuffer(row[c], np.int64) for c in ("id", "a", "b"))
    v = np.frombuffer(row["v"]).reshape(len(ids), -1)
    cut = index.left.shape[1]
    begin = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0)))
    names, label = np.unique(np.asarray(row["label"], str), return_inverse=True)
    held = {"id": ids, "v": v, "label": label, "labels": dict(zip(names.tolist(), range(len(names)))), "rows": np.arange(len(ids))}
    for codes, half, book, name in ((a, v[:, :cut], index.left, "left"), (b, v[:, cut:], index.right, "right")):
        used, place = np.unique(codes, return_inverse=True)
        radius = np.zeros(len(used))
        np.maximum.at(radius, place, np.sqrt(((half - book[codes]) ** 2).sum(1)))
        held |= {name: book[used], f"{name}_radius": radius, f"{name}_place": place}
    held["cells"] = {(int(held["left_place"][s]), int(held["right_place"][s])): (s, e)
                     for s, e in zip(begin.tolist(), [*begin[1:].tolist(), len(ids)])}
    return held


def _search(queries: DataFrame, shards: DataFrame, index: Index, same: bool, k: int, blocks: int,
            nearest: bool = False) -> DataFrame:
    """The best matches of every query in each window, shard by shard."""
    asked = _route(queries, index, nearest).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    pairs = asked.select(F.col("shard").alias("_shard"), F.col("block").alias("_block")).distinct()
    held = shards.join(pairs, F.col("shard") == F.col("_shard"))

    def visit(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(shard):
            rows = _unpack(shard.iloc[0], index)
            for query in some.itertuples(index=False):
                found += _visit(query, rows, same, k)
        return pd.DataFrame(found, columns=["query_id", "lo", "hi", "vec_id", "score"])

    best = Window.partitionBy("query_id", "lo", "hi").orderBy(F.desc("score"), "vec_id")
    return (
        asked.groupBy("shard", "block").cogroup(held.groupBy("_shard", "_block")).applyInPandas(visit, FOUND)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, sample: int = 20_000, key: str = "vec_id", vector: str = "embedding",
         label: str = "label") -> DataFrame:
    """The hardest negatives for each of an anchor's nearest neighbours of its own label.

    A component x counts as floor(scale * x) and a score is an inner product;
    higher ones come first, ties going to the smaller id. An anchor's positives
    are its ``positives`` best other rows of the same label. Its negatives for
    each are the ``negatives`` best rows of another label whose score lies
    between ``low`` and ``high`` percent of the positive's. All results are
    exact; only the codebooks are fitted on a sample of at most ``sample`` rows.

    Rows take no part if their id, label or vector is null, if the vector is
    empty or holds null or non-finite components, or if its length is not the
    most common one. Anchors without positives or fitting negatives give no
    rows. Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hard-negatives")
    rows = _usable(vectors, scale, key, vector, label)
    sizes = rows.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if sizes is None:
        none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], none)
    dim, total = sizes
    index, shards = _build(spark, rows.where(F.size("v") == dim), dim, total, sample, folder)
    asked = _usable(anchors, scale, key, vector, label).where(F.size("v") == dim).dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def windowed(lo, hi) -> DataFrame:
        return asked.withColumns({"lo": F.array(lo), "hi": F.array(hi)})

    endless = F.lit(float("inf"))
    # The most promising shard tells how good a positive must be at least.
    early = _search(windowed(-endless, endless), shards, index, True, positives, blocks, nearest=True)
    least = early.where(F.col("rank") == positives).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    asked_again = asked.join(least, "id", "left").select(
        *asked.columns, F.array(F.coalesce("least", -endless)).alias("lo"), F.array(endless).alias("hi"))
    path = os.path.join(folder, "positives")
    _search(asked_again, shards, index, True, positives, blocks).select(
        F.col("query_id").alias("id"), F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"),
    ).withColumns({
        "lo": F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100)) div 100)").cast("double"),
        "hi": F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100").cast("double"),
    }).write.parquet(path)
    close = spark.read.parquet(path)
    windows = close.where("lo <= hi").groupBy("id").agg(F.array_sort(F.collect_set(F.struct("lo", "hi"))).alias("w")).select(
        "id", F.col("w.lo").alias("lo"), F.col("w.hi").alias("hi"))
    hard = _search(asked.join(windows, "id"), shards, index, False, negatives, blocks)
    return close.withColumnRenamed("id", "query_id").join(hard, ["query_id", "lo", "hi"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").cast("long").alias("negative_score"))
